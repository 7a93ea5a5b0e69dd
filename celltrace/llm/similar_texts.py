"""Find documents whose sets of word shingles reach a Jaccard similarity, 0.9 unless told otherwise.

Each set becomes a parity sketch: every shingle's hash is XORed into one cell,
so two sketches differ in no more cells than the sets differ in shingles.  Sets
of sizes a and b that reach the threshold t differ in at most
(a + b) (1 - t) / (1 + t) shingles.  With more cells than that at least one is
equal, and a join on (band of sizes, cell, content) meets every pair.  Cells of
few shingles are equal in many unlike texts, so each set leaves out its lightest
ones, as long as more cells stay than can differ.  A second sketch of single
bits discards most of the other pairs by its Hamming distance; what is left is
compared shingle by shingle.

Equal sets are one node throughout, so thousands of copies cost as much as one.
Inside a cell, sets are first compared with the cell's smallest set and their
neighbour, which joins groups of near copies at a cost linear in their size.
Only members that are still apart meet pair by pair; large cells are cut into
blocks of bounded size for that.

That finds the groups, not every link inside them.  Links join only members of
one group, so they are counted there: parts of a group of bounded size meet in
twos, and a matrix product gives the shingles that each pair has in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.llm.corpus import read_table, stored
from celltrace.operators.graph import connected_components

SKETCH_BITS = 1024
BLOCK = 512
FEW = 16
BROADCAST_SETS = 500_000
#: Shingles in one part of a group when links are counted; each set weighs SET_WEIGHT more, which bounds their number.
PART_SHINGLES = 1 << 21
SET_WEIGHT = 2048
COLUMNS = 4096

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Likeness:
    """When two texts are similar: ``percent`` of all their shingles of ``width`` words are in both."""

    width: int = 3
    percent: int = 90

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent < 100:
            raise ValueError(f"no shingle width and percentage below 100: {self.width}, {self.percent}")

    @cached_property
    def bands(self) -> np.ndarray:
        """First size of each band; similar sets lie in the same band or in neighbouring ones."""
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(bounds[-1] * 100 // self.percent + 1)
        return np.array(bounds)

    def most_apart(self, shingles: int) -> int:
        """In how many shingles two similar sets can differ that have so many together."""
        return (100 - self.percent) * shingles // (100 + self.percent)


DEFAULT = Likeness()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


class _WordHashes(dict):
    """Hashes of words, kept for one task: workers are used again, and by other jobs too."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_set(text: str | None, width: int = DEFAULT.width, hashes: _WordHashes | None = None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``width`` words, A-Z in lower case.

    A text of fewer words has its whole sequence as only shingle; a text without
    words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = _WordHashes() if hashes is None else hashes
    if len(hashes) > 200_000:
        hashes.clear()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mixed(out + h[i: len(h) - width + 1 + i])
    return np.unique(out)


def cell_keys(shingles: np.ndarray, like: Likeness = DEFAULT) -> np.ndarray:
    """Keys of the set's sketch cells, for the pair of bands that starts at its own and the one before.

    An equal cell holds equally many shingles in both sets.  So if each set keeps
    all cells from some weight on, and more of them than can differ, the set with
    the higher weight has an equal cell among its own, and the other keeps it too.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64)
    band, keys = int(np.searchsorted(like.bands, n, "right")) - 1, []
    for first in (band - 1, band):
        if first < 0:
            continue
        largest = int(like.bands[first + 2]) - 1
        cells = like.most_apart(2 * largest) * 5 // 4 + 1
        cell = ((shingles >> np.uint64(16)) % np.uint64(cells)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        at = np.flatnonzero(np.diff(cell[order], prepend=-1))
        content = np.zeros(cells, np.uint64)
        content[cell[order][at]] = np.bitwise_xor.reduceat(shingles[order], at)
        weight = np.bincount(cell, minlength=cells)
        apart = like.most_apart(n + min(largest, n * 100 // like.percent))
        kept = weight >= np.sort(weight)[cells - 1 - apart]
        keys.append(_mixed(content + _mixed(np.arange(cells, dtype=np.uint64) + np.uint64(first << 40)))[kept])
    return np.concatenate(keys).view(np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles that fall on each of ``SKETCH_BITS`` bits."""
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(int), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
        sets = [shingle_set(t, like.width, hashes) for t in batch["text"].to_pylist()]
        ids = [int((_mixed(np.bitwise_xor.reduce(s) + _mixed(s.sum(dtype=np.uint64) + np.uint64(len(s))))).view(np.int64))
               if len(s) else None for s in sets]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_id": pa.array(ids, pa.int64()),
            "sketch": pa.array([bit_sketch(s) for s in sets], pa.binary()),
            "cells": pa.array([cell_keys(s, like) for s in sets], pa.list_(pa.int64()))})


def _within_reach(a: pd.DataFrame, b: pd.DataFrame, like: Likeness) -> np.ndarray:
    """Whether sizes and Hamming distance allow each pair of rows (n, sketch) to be similar."""
    bits = [np.frombuffer(b"".join(x["sketch"]), np.uint64).reshape(-1, SKETCH_BITS // 64) for x in (a, b)]
    apart = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)
    n, m = a["n"].to_numpy(), b["n"].to_numpy()
    return (apart <= like.most_apart(n + m)) & (100 * np.minimum(n, m) >= like.percent * np.maximum(n, m))


def _prune(frames: Iterator[pd.DataFrame], like: Likeness) -> Iterator[pd.DataFrame]:
    for f in frames:
        if len(f):
            a, b = (f[["n_" + s, "sketch_" + s]].set_axis(["n", "sketch"], axis=1) for s in "ab")
            yield f.loc[_within_reach(a, b, like), ["a", "b"]]


def _block_pairs(block: pd.DataFrame, like: Likeness) -> pd.DataFrame:
    """Pairs of a block pair's sets that lie in different components and may be similar."""
    one, two = block["one"].iloc[0], block["two"].iloc[0]
    left, right = (block[block["block"] == b] for b in (one, two))
    apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()
    if one == two:
        apart &= left["set_id"].to_numpy()[:, None] > right["set_id"].to_numpy()
    i, j = np.nonzero(apart)
    keep = _within_reach(left.iloc[i], right.iloc[j], like) if len(i) else np.zeros(0, bool)
    ids = np.sort(np.column_stack([left["set_id"].to_numpy()[i[keep]], right["set_id"].to_numpy()[j[keep]]]), axis=1)
    return pd.DataFrame(ids, columns=["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["shingles_a"], batch["shingles_b"]):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            both = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * both >= like.percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _in_reach(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) of sets whose sizes and sketches allow them to be similar."""
    sides = [sets.select(F.col("set_id").alias(s), F.col("n").alias("n_" + s), F.col("sketch").alias("sketch_" + s)) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(lambda f: _prune(f, like), "a long, b long")


def _similar(pairs: DataFrame, shingles: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold, compared shingle by shingle."""
    with_a = pairs.join(shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
    with_both = with_a.join(shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    return with_both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(lambda b: _verify(b, like), "a long, b long")


def _shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
        sets = [shingle_set(t, width, hashes).view(np.int64) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"set_id": batch["set_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _count_links(part: pd.DataFrame, like: Likeness) -> pd.DataFrame:
    """For the sets of two parts of a group, or of one, how many of the other part each is similar to."""
    one, two = part["one"].iloc[0], part["two"].iloc[0]
    left, right = (np.flatnonzero(part["part"] == p) for p in (one, two))
    sizes = part["shingles"].map(len).to_numpy()
    _, column, times = np.unique(np.concatenate(part["shingles"].to_list()), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(part)), sizes)[times[column] > 1]
    column = (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(part), COLUMNS), np.float32)
        holds[row[here], column[here] - start] = 1
        both += holds[left] @ holds[right].T
    both = both.astype(np.int64)
    similar = 100 * both >= like.percent * (sizes[left][:, None] + sizes[right] - both)
    if one == two:
        np.fill_diagonal(similar, False)
        return pd.DataFrame({"set_id": part["set_id"].to_numpy()[left], "n_links": similar.sum(axis=1)})
    return pd.DataFrame({"set_id": part["set_id"].to_numpy()[np.concatenate([left, right])],
                         "n_links": np.concatenate([similar.sum(axis=1), similar.sum(axis=0)])})


def _links_of_each(components: DataFrame, shingles: DataFrame, like: Likeness) -> DataFrame:
    """How many other sets each set of a group is similar to: set_id, n_links."""
    sized = components.join(shingles.select("set_id", F.size("shingles").alias("n")), "set_id")
    groups = sized.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum(F.col("n") + SET_WEIGHT).alias("weight")).where("members > 1")
    members = components.join(groups, "component")
    parts = F.ceil(F.col("weight") / PART_SHINGLES)
    meetings = (members.where("members > 2").withColumn("part", F.pmod(F.xxhash64("set_id"), parts))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
                .select("set_id", "component", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))
    counted = (meetings.join(shingles, "set_id").groupBy("component", "one", "two")
               .applyInPandas(lambda p: _count_links(p, like), "set_id long, n_links long"))
    pairs = members.where("members = 2").select("set_id", F.lit(1).cast("long").alias("n_links"))
    return counted.groupBy("set_id").agg(F.sum("n_links").alias("n_links")).unionByName(pairs)


def _components(docs: DataFrame, like: Likeness) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every row's set, the component of each set that shares a cell, and the shingles of those sets.

    An id need not name one text, so a row is known by its id and the hash of its text.
    """
    sketched = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        lambda b: _sketch(b, like), "doc_id long, text_hash long, n_shingles long, set_id long, sketch binary, cells array<long>"), "shingle-sketches")
    sets = sketched.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    cells = (sketched.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("cells").alias("cells"))
             .select("set_id", F.explode("cells").alias("cell")))
    in_cell = Window.partitionBy("cell")
    shared = stored(cells.withColumn("before", F.lag("set_id").over(in_cell.orderBy("set_id")))
                    .withColumn("least", F.min("set_id").over(in_cell)).withColumn("most", F.max("set_id").over(in_cell))
                    .where("least < most").drop("most"), "shared-cells")
    members = shared.select("set_id").distinct()
    sets = stored(sets.join(members, "set_id"), "candidate-sets")
    # One text of each set brings the shingles, if possible one with an id; few enough travel to the texts, more are shuffled.
    wanted = (sketched.where("set_id IS NOT NULL").join(sets.select("set_id"), "set_id")
              .groupBy("set_id").agg(F.max(F.struct("doc_id", "text_hash")).alias("d")).select("set_id", "d.*"))
    if sets.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col("doc_id").alias("_id"), "text", F.xxhash64("text").alias("_hash")).join(
        wanted, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))).select("set_id", "text")
    shingles = stored(texts.mapInArrow(lambda b: _shingles(b, like.width), "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "candidate-shingles")

    near = shared.select(F.explode(F.array("before", "least")).alias("a"), F.col("set_id").alias("b")).where("a < b").distinct()
    links = stored(_similar(_in_reach(near, sets, like), shingles, like), "similar-sets")
    apart = connected_components(sets.select("set_id"), links, node="set_id", src="a", dst="b")

    # Cells whose members are not yet one component: compare across components.
    open_rows = stored(shared.select("cell", "set_id").join(apart, "set_id")
                       .withColumn("_low", F.min("component").over(in_cell)).withColumn("_high", F.max("component").over(in_cell))
                       .where("_low < _high").withColumn("members", F.count(F.lit(1)).over(in_cell))
                       .select("cell", "set_id", "component", "members"), "open-cells")
    few = open_rows.where(F.col("members") <= FEW)
    others = few.select("cell", F.col("set_id").alias("a"), F.col("component").alias("_other"))
    across = few.join(others, "cell").where("a < set_id AND component != _other").select("a", F.col("set_id").alias("b")).distinct()
    blocks = (open_rows.where(F.col("members") > FEW).join(sets.select("set_id", "n", "sketch"), "set_id")
              .withColumn("block", F.floor((F.row_number().over(in_cell.orderBy("set_id")) - 1) / BLOCK))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("members") - 1) / BLOCK))))
              .select("cell", "set_id", "component", "n", "sketch", "block", F.least("block", "other").alias("one"),
                      F.greatest("block", "other").alias("two")))
    across = _in_reach(across, sets, like).unionByName(blocks.groupBy("cell", "one", "two").applyInPandas(lambda f: _block_pairs(f, like), "a long, b long")).distinct()
    links = links.unionByName(stored(_similar(across, shingles, like), "similar-sets"))
    return sketched, connected_components(sets.select("set_id"), links, node="set_id", src="a", dst="b"), shingles


def group_similar(docs: DataFrame, width: int = DEFAULT.width, percent: int = DEFAULT.percent) -> DataFrame:
    """Groups of similar texts: doc_id, n_shingles, n_links and component_id for every row.

    component_id is the smallest doc_id that the row reaches over links between
    similar texts; n_links counts all different sets that are similar to the
    row's.  Rows with a null doc_id take part and never name a group.  Texts without words are linked with nothing, and are their own
    component.  Texts are similar when ``percent`` of all their shingles of
    ``width`` words are in both.
    """
    like = Likeness(width, percent)
    sketched, components, shingles = _components(docs, like)
    components = stored(components, "set-components")
    degrees = _links_of_each(components, shingles, like)
    grouped = (sketched.select("set_id", "doc_id").where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
               .join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    names = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_set = grouped.join(names, "component").join(degrees, "set_id", "left").select("set_id", "component_id", "n_links")
    return sketched.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, width: int = DEFAULT.width, percent: int = DEFAULT.percent) -> DataFrame:
    """Keep one document of each group of similar texts, the one of the smallest doc_id.

    Rows that repeat a kept doc_id with the same text go too.  Rows without a
    doc_id stay, as no smallest one can be named among them.
    """
    sketched, components, _ = _components(docs, Likeness(width, percent))
    named = sketched.where("doc_id IS NOT NULL").select("set_id", F.struct("doc_id", "text_hash").alias("row"))
    firsts = (named.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("row").alias("row")).join(components, "set_id", "left")
              .groupBy(F.coalesce("component", "set_id")).agg(F.min("row").alias("row")).select("row"))
    keep = stored(firsts.unionByName(named.where("set_id IS NULL").select("row"))
                  .select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")), "first-documents")
    if keep.count() <= BROADCAST_SETS:
        keep = F.broadcast(keep)
    kept = docs.join(keep, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of similar documents."""
    return group_similar(read_table(spark, data_dir, "documents"))
