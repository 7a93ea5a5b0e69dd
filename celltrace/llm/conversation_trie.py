"""Prefix tree of conversations: what a store or a cache of shared beginnings would save.

A node stands for a beginning that conversations share, from the root (no turns)
on.  Turns are encoded by a dictionary of distinct (role, text), and conversations
by the ids of their turns.  Equal conversations are one sequence from then on.

The sorted sequences are dealt into ranges.  Each range is put into ternary search
trees, from the middle sequence outwards, so that the trees are balanced.  One
walk from the youngest node back to the oldest then adds up members, leaves and
savings.  A beginning may be shared across ranges.  Each range knows the last
sequence of the one before, so nothing is counted twice, and nodes on a range's
borders are added up by a checksum of their beginning.

Conversations of more than ``PART`` turns are cut.  Each part is a tree of its
own below the node where the part before ended; parts are taken from the last to
the first.  So no conversation has to fit into one task.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.llm.corpus import numbered, stored

PART = 4096
#: Turns in one tree; and decimal ids joined into one text before they are hashed.
TREE_TURNS = 500_000
IDS_AT_ONCE = 50_000

_EMPTY = hashlib.sha256(b"").hexdigest()
_SEQUENCE = ["start", "ids"]
_NODES = ("prefix binary, parent_prefix binary, start long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string")


# ------------------------------------------------------------ sequences of turn ids

def encoded_parts(turns: DataFrame, conversations: DataFrame, part: int = PART) -> DataFrame:
    """Conversations as turn ids: conv_id, part, start, ids, sizes (UTF-8 bytes) and last.

    ``start`` names all turns before the part; it is 0 for the first one.  The part
    that ends a conversation is ``last``; it is empty where the turns fill all
    parts before it.
    """
    texts = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    key = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    placed = stored(numbered(texts, "conv_id", ["turn", "role", "text"])
                    .select("conv_id", "place", key.alias("key"), F.octet_length("text").cast("long").alias("size")), "placed-turns")
    dictionary = stored(placed.groupBy("key").agg(F.first("size").alias("size")).withColumn("id", F.monotonically_increasing_id()), "turn-dictionary")
    parts = (placed.drop("size").join(dictionary, "key").groupBy("conv_id", F.floor(F.col("place") / part).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("place", "id", "size"))).alias("t"))
             .select("conv_id", "part", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes")))
    none = F.array().cast("array<long>")
    full = parts.where(F.size("ids") == part).select("conv_id", (F.col("part") + 1).alias("part"))
    ends = (full.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().withColumn("part", F.lit(0).cast("long")))
            .join(parts.select("conv_id", "part"), ["conv_id", "part"], "left_anti").withColumn("ids", none).withColumn("sizes", none))
    whole = stored(parts.unionByName(ends), "conversation-parts").withColumn("last", F.size("ids") < part)
    # A row for each part meets here, not for each turn; conversations of one part need no look back.
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = whole.join(full.select("conv_id").distinct(), "conv_id", "left_semi").withColumn("start", F.coalesce(F.bit_xor(_mark()).over(before), F.lit(0)))
    return whole.join(full.select("conv_id").distinct(), "conv_id", "left_anti").withColumn("start", F.lit(0).cast("long")).unionByName(cut)


def _mark():
    """What a part adds to the name of all turns up to its end."""
    return F.xxhash64("part", "ids")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbouring sequences as one row: how many, and the ids of those that end, joined by commas."""
    held, ids, sizes, n = None, [], None, 0

    def row() -> pa.RecordBatch:
        lists = pa.list_(pa.int64())
        return pa.RecordBatch.from_pydict({
            "start": pa.array([held[0]], pa.int64()), "ids": pa.array([held[1]], lists), "sizes": pa.array([sizes], lists), "last": pa.array([held[2]]),
            "conv_id": pa.array([ids[0]], pa.int64()), "n": pa.array([n], pa.int64()), "text": [",".join(map(str, ids)) if held[2] else ""]})

    for batch in batches:
        for r in batch.to_pylist():
            key = (r["start"], r["ids"], r["last"])
            if key != held or len(ids) >= IDS_AT_ONCE:
                if ids:
                    yield row()
                held, ids, sizes, n = key, [], r["sizes"], 0
            ids.append(r["conv_id"])
            n += 1
    if ids:
        yield row()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence, with the SHA-256 of the ids of the conversations that end there."""
    held, first, sha = None, None, None

    def row() -> pa.RecordBatch:
        lists = pa.list_(pa.int64())
        return pa.RecordBatch.from_pydict({
            "start": pa.array([held[0]], pa.int64()), "ids": pa.array([held[1]], lists), "sizes": pa.array([first["sizes"]], lists),
            "conv_id": pa.array([first["conv_id"]], pa.int64()), "n": pa.array([n], pa.int64()),
            "ends_sha256": pa.array([sha.hexdigest() if held[2] else None], pa.string())})

    n = 0
    for batch in batches:
        for r in batch.to_pylist():
            key = (r["start"], r["ids"], r["last"])
            if key != held:
                if held is not None:
                    yield row()
                held, first, sha, n = key, r, hashlib.sha256(r["text"].encode()), r["n"]
            else:
                sha.update(("," + r["text"]).encode())
                n += r["n"]
    if held is not None:
        yield row()


def distinct_sequences(parts: DataFrame) -> DataFrame:
    """Equal parts as one: start, ids, sizes, the least conv_id, their number n, and ends_sha256 (null unless they end there).

    A hash over many ids can only be taken in order.  The ids are joined into long
    texts by many tasks first; only these texts meet in one task, one after another.
    """
    order = [*_SEQUENCE, "conv_id"]
    rows = parts.select(*order, "sizes", "last").repartitionByRange(*order).sortWithinPartitions(*order)
    joined = rows.mapInArrow(_joined_ids, "start long, ids array<long>, sizes array<long>, last boolean, conv_id long, n long, text string")
    return (joined.repartition(*_SEQUENCE).sortWithinPartitions(*order)
            .mapInArrow(_digests, "start long, ids array<long>, sizes array<long>, conv_id long, n long, ends_sha256 string"))


# ------------------------------------------------------------------ trees of one range

class TernaryTree:
    """Nodes of a ternary search tree over sequences: smaller and greater siblings, and the first child."""

    def __init__(self) -> None:
        self.key, self.less, self.more, self.child = [0], [-1], [-1], [-1]
        self.parent, self.depth, self.size = [-1], [-1], [0]
        self.n, self.conv_id, self.children, self.leaves, self.saved = [0], [0], [0], [0], [0]
        self.ends: dict[int, str | None] = {}

    def _new(self, key: int, parent: int, size: int) -> int:
        for column, value in ((self.key, key), (self.less, -1), (self.more, -1), (self.child, -1), (self.parent, parent), (self.size, size),
                              (self.depth, self.depth[parent] + 1), (self.n, 0), (self.conv_id, None), (self.children, 0), (self.leaves, 0), (self.saved, 0)):
            column.append(value)
        return len(self.key) - 1

    def insert(self, keys: list[int], sizes: list[int], n: int, conv_id: int) -> list[int]:
        """Put in a sequence that ``n`` conversations have; returns the nodes on its path."""
        path, parent = [], 0
        for key, size in zip(keys, sizes):
            node, side, before = self.child[parent], self.child, parent
            while node >= 0 and self.key[node] != key:
                side, before = (self.less if key < self.key[node] else self.more), node
                node = side[node]
            if node < 0:
                node = side[before] = self._new(key, parent, size)
            self.n[node] += n
            self.conv_id[node] = conv_id if self.conv_id[node] is None else min(conv_id, self.conv_id[node])
            path.append(node)
            parent = node
        return path


def _shared(a: list[int] | None, b: list[int]) -> int:
    n = 0
    for x, y in zip(a or (), b):
        if x != y:
            break
        n += 1
    return n


def _prefixes(keys: list[int]) -> list[bytes]:
    """A checksum of each beginning of a sequence."""
    sha, out = hashlib.blake2b(digest_size=16), []
    for k in keys:
        sha.update(struct.pack("<q", k))
        out.append(sha.digest())
    return out


def tree_nodes(rows: list[dict], before: list[int] | None, first_depth: int) -> pa.RecordBatch:
    """All nodes of some neighbouring sequences in order; ``before`` is the sequence that precedes them, if any.

    Nodes on the borders carry the checksum of their beginning, for others hold
    parts of them as well.
    """
    tree, paths = TernaryTree(), [None] * len(rows)
    keys = [[r["start"], *r["ids"]] for r in rows]
    spans = [(0, len(rows))]
    while spans:  # the middle one first, then the middles of both halves
        lo, hi = spans.pop()
        if lo < hi:
            mid, r = (lo + hi) // 2, rows[(lo + hi) // 2]
            paths[mid] = tree.insert(keys[mid], [0, *r["sizes"]], r["n"], r["conv_id"])
            spans += [(lo, mid), (mid + 1, hi)]
    for r, path in zip(rows, paths):
        end = path[-1]
        if r["ends_sha256"] is not None:
            tree.ends[end] = r["ends_sha256"]
        if r["below"] is not None:  # the tree of the next part
            tree.children[end], tree.leaves[end], tree.saved[end] = (r["below"][c] for c in ("n_children", "n_leaves", "saved_tokens"))
            tree.ends[end] = r["below"]["ends_sha256"]
    old = _shared(before, keys[0])
    known = set(paths[0][:old])
    for node in range(len(tree.key) - 1, 0, -1):  # children are younger than their parents
        parent, new = tree.parent[node], node not in known
        if tree.child[node] < 0 and not tree.leaves[node]:
            tree.leaves[node] = 1
        if new is False and before is not None and node == paths[0][old - 1] and len(before) == old:
            tree.leaves[node] -= 1  # it was a leaf until now
        tree.saved[node] += tree.n[node] * tree.size[node] - new * tree.size[node]
        tree.children[parent] += new
        tree.leaves[parent] += tree.leaves[node]
        tree.saved[parent] += tree.saved[node]
    border: dict[int, bytes] = {}
    for path, k in ((paths[0][:old], keys[0]), (paths[-1], keys[-1])):
        border.update(zip(path, _prefixes(k)))
    nodes = range(1, len(tree.key))
    parents = [tree.parent[i] for i in nodes]
    return pa.RecordBatch.from_pydict({
        "prefix": pa.array([border.get(i) for i in nodes], pa.binary()), "parent_prefix": pa.array([border.get(p) for p in parents], pa.binary()),
        "start": pa.array([tree.key[i] if not tree.depth[i] else None for i in nodes], pa.int64()), "conv_id": pa.array(tree.conv_id[1:], pa.int64()),
        "depth": pa.array([first_depth + tree.depth[i] for i in nodes], pa.int64()),
        "parent_conv_id": pa.array([tree.conv_id[p] if p and p not in border else None for p in parents], pa.int64()),
        "n_convs": pa.array(tree.n[1:], pa.int64()), "n_children": pa.array(tree.children[1:], pa.int64()), "n_leaves": pa.array(tree.leaves[1:], pa.int64()),
        "saved_tokens": pa.array(tree.saved[1:], pa.int64()), "ends_sha256": pa.array([tree.ends.get(i) for i in nodes], pa.string())})


def _range_trees(batches: Iterator[pa.RecordBatch], last: dict[int, list[int]], first_depth: int, most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted ranges; ``last`` holds the sequence before each range."""
    rows, turns, at, before = [], 0, None, None
    for batch in batches:
        for r in batch.to_pylist():
            if rows and (r["range"] != at or turns >= most):
                yield tree_nodes(rows, before, first_depth)
                before, rows, turns = [rows[-1]["start"], *rows[-1]["ids"]], [], 0
            if r["range"] != at:
                at, before = r["range"], last.get(r["range"])
            rows.append(r)
            turns += len(r["ids"]) + 1
    if rows:
        yield tree_nodes(rows, before, first_depth)


# ------------------------------------------------------------------------- whole tree

def _part_nodes(sequences: DataFrame, first_depth: int, most: int) -> DataFrame:
    """Nodes of the trees over one part of all conversations."""
    ranged = stored(sequences.repartitionByRange(*_SEQUENCE).withColumn("range", F.spark_partition_id()), "sequence-ranges")
    # One sequence for each range; the number of ranges is a setting of the session.
    ends = sorted((r["range"], r["s"]) for r in ranged.groupBy("range").agg(F.max(F.struct(*_SEQUENCE)).alias("s")).collect())
    last = {b: [s["start"], *s["ids"]] for (_, s), (b, _) in zip(ends, ends[1:])}
    nodes = stored(ranged.repartition("range").sortWithinPartitions("range", *_SEQUENCE)
                   .mapInArrow(lambda b: _range_trees(b, last, first_depth, most), _NODES), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    one = [F.max(c).alias(c) for c in ("parent_prefix", "start", "depth", "parent_conv_id", "ends_sha256")]
    border = nodes.where("prefix IS NOT NULL").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), *sums, *one)
    whole = nodes.where("prefix IS NULL").unionByName(border)
    parents = border.select(F.col("prefix").alias("_prefix"), F.col("conv_id").alias("_parent"))
    return stored(whole.join(parents, F.col("parent_prefix") == F.col("_prefix"), "left")
                  .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).drop("prefix", "parent_prefix", "_prefix", "_parent"), "trie-nodes")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, part: int = PART, tree_turns: int = TREE_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (the smallest that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (UTF-8 bytes that sharing saves) of the
    node and all below it, and ends_sha256 over the conversations that end there.

    Turns go by ``turn``, null first, then by role and text.  A null role or text is
    empty; rows without a conv_id are left out.  ``conversations`` names those that
    count even if they have no turns.  Without any conversation there is no node.
    """
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    parts = stored(encoded_parts(turns, named, part), "conversation-parts")
    last = parts.agg(F.max("part")).first()[0]
    nodes, below = [], None
    for p in range(last if last is not None else -1, -1, -1):
        sequences = distinct_sequences(parts.where(F.col("part") == p))
        if below is None:
            sequences = sequences.withColumn("below", F.lit(None).cast("struct<n_children: long, n_leaves: long, saved_tokens: long, ends_sha256: string>"))
        else:
            here = F.when(F.size("ids") == part, F.col("start").bitwiseXOR(F.xxhash64(F.lit(p).cast("long"), "ids")))
            sequences = sequences.join(below, here == F.col("_start"), "left").drop("_start")
        level = _part_nodes(sequences, p * part, tree_turns)
        below = level.where("start IS NOT NULL").select(F.col("start").alias("_start"), F.struct("n_children", "n_leaves", "saved_tokens", "ends_sha256").alias("below"))
        nodes.append(level if p == 0 else level.where("start IS NULL"))
    if not nodes:
        nodes = [turns.sparkSession.createDataFrame([], _NODES)]
    whole = nodes[0]
    for level in nodes[1:]:
        whole = whole.unionByName(level)
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
