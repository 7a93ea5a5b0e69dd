"""Merkle trees over a dataset's rows, with a proof for each row that it belongs to the root.

Each row is a leaf: a digest of its fields.  The leaves of a group are taken in
order, and every ``ARITY`` neighbouring nodes become one node of the next level,
until one is left; these tops, in order of their groups, are put together the
same way and give the root.  A row's proof lists the siblings on its way up.
With it, anyone who has the row and the root can check the row alone.

Proofs are found by pointer jumping.  Each node first knows its parent and the
siblings met on that step.  Then every node joins what its current ancestor
knows, which doubles the distance and lines up the siblings, until all reach
their top: as many rounds as the logarithm of the levels.  The leaves, seven
eighths of all nodes, join once at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.corpus import numbered, stored

ARITY = 8
#: Siblings of one step, left and right of the node, as digests in a row.
PROOF = "array<struct<left: binary, right: binary>>"
RESULTS = ("subroot", "root", "proof")


def digest(*values: Column | str) -> Column:
    """Hex SHA-256 of fields, each as its number of bytes, a colon and its text, or as a dash if it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def _joined(digests: Column) -> Column:
    """Binary digests of an array in a row."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all sibling digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _step(children: Column, at: Column) -> Column:
    """The siblings of the child at place ``at``."""
    return F.struct(_joined(F.slice(children, F.lit(1), at)).alias("left"),
                    _joined(F.slice(children, at + 2, F.lit(ARITY))).alias("right"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above the leaves, level by level: tree, place, members (of the level), digest and children."""
    largest, nodes, levels = leaves.agg(F.max("members")).first()[0] or 0, leaves, []
    while largest > 1:
        runs = (nodes.where("members > 1").groupBy("tree", F.floor(F.col("place") / ARITY).alias("run"))
                .agg(F.first("members").alias("members"), F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children")))
        nodes = stored(runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("members") / ARITY).alias("members"),
                                   F.unhex(F.sha2(_hex(_joined(F.col("children"))), 256)).alias("digest"), "children"), "merkle-level")
        levels.append(nodes)
        largest = -(-largest // ARITY)
    return levels


def _paths(levels: list[DataFrame]) -> DataFrame:
    """For every node above the leaves and below its top: the siblings on its whole way up."""
    child = F.posexplode("children").alias("at", "_")
    links = [nodes.select("tree", F.lit(i).alias("level"), F.col("place").alias("up"), "children", child)
             .select("tree", "level", (F.col("up") * ARITY + F.col("at")).alias("place"), (F.col("level") + 1).alias("up_level"), "up",
                     F.array(_step(F.col("children"), F.col("at"))).alias("steps")) for i, nodes in enumerate(levels) if i]
    paths, reach = stored(reduce(DataFrame.unionByName, links), "merkle-paths"), 1
    while reach < len(links):
        further = paths.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("place").alias("_place"),
                               F.col("up_level").alias("_up_level"), F.col("up").alias("_up"), F.col("steps").alias("_steps"))
        same = (F.col("tree") == F.col("_tree")) & (F.col("up_level") == F.col("_level")) & (F.col("up") == F.col("_place"))
        paths = stored(paths.join(further, same, "left").select(
            "tree", "level", "place", F.coalesce("_up_level", "up_level").alias("up_level"), F.coalesce("_up", "up").alias("up"),
            F.when(F.col("_steps").isNull(), F.col("steps")).otherwise(F.concat("steps", "_steps")).alias("steps")), "merkle-paths")
        reach *= 2
    return paths


def _climbed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, order, digest, row) with ``steps`` to their trees' tops; and the tops: tree, digest."""
    placed = stored(numbered(leaves, "tree", ["order", "digest"]).drop("order"), "merkle-leaves")
    levels = _levels(placed)
    tops = reduce(DataFrame.unionByName, [n.where("members = 1").select("tree", "digest") for n in [placed, *levels]])
    none = F.array().cast(PROOF)
    if not levels:
        return placed.select("tree", "row", none.alias("steps")), tops
    runs = levels[0].select("tree", "place", "children")
    if len(levels) > 1:
        runs = runs.join(_paths(levels).where("level = 1").select("tree", "place", "steps"), ["tree", "place"], "left")
    else:
        runs = runs.withColumn("steps", none)
    runs = runs.select(F.col("tree").alias("_tree"), F.col("place").alias("_run"), "children", F.coalesce("steps", none).alias("_steps"))
    met = placed.join(runs, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / ARITY) == F.col("_run")), "left")
    own = F.array(_step(F.col("children"), F.pmod("place", F.lit(ARITY)).cast("int")))
    return met.select("tree", "row", F.when(F.col("children").isNull(), none).otherwise(F.concat(own, "_steps")).alias("steps")), tops


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with the top of their group's tree, the root, and each row's proof.

    ``leaf`` names the column with the rows' hex digests (see ``digest``).  Groups
    ascend with null first, and so do the rows of a group by ``order``; rows equal
    there follow their leaves.  A row that is its group's only one is the top.
    Columns called subroot, root or proof are replaced.
    """
    # A null group sorts before the empty text, and both before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    steps, tops = _climbed(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.unhex(leaf).alias("digest"), F.struct("*").alias("row")))
    above, root = _climbed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "digest").alias("row")))
    above = stored(above.join(root, "tree").select(F.col("row.tree").alias("_tree"), _hex(F.col("row.digest")).alias("subroot"),
                                                   _hex(F.col("digest")).alias("root"), F.col("steps").alias("_above")), "merkle-tops")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in RESULTS]
    return steps.join(above, F.col("tree") == F.col("_tree")).select(*kept, "subroot", "root", F.concat("steps", "_above").alias("proof"))


def manifest(docs: DataFrame) -> DataFrame:
    """The signed-off state of a corpus: doc_id, lang, leaf, subroot, root and proof of every document."""
    return with_proofs(docs.select("doc_id", "lang", digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf")))
