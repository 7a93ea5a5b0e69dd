"""Find benchmark passages inside documents, also with small edits.

A document holds a passage of an item when ``WINDOW`` consecutive characters of
the item (all of a shorter item) align with some part of the document within one
edit per ``CHARS_PER_EDIT`` characters.  Case and the kind and amount of white
space do not count.

Two texts that close share many q-grams, nearly on one diagonal.  Documents are
scanned once for q-grams of the benchmark; hits are counted per item in
overlapping bands of diagonals, and only where enough of them lie within one
window does a banded alignment decide.

The benchmark travels to the tasks as an index, in blocks of bounded size: a
larger benchmark takes more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.corpus import read_table, stored

Q = 12
WINDOW = 64
CHARS_PER_EDIT = 20
LEAST_LENGTH = 24
BLOCK_CHARS = 4_000_000
CHARS_AT_ONCE = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_TABLE_BITS = 24


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().replace("\0", " ").split())


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` characters from each position on (8 and 4 at a time)."""
    def joined(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
        n = min(len(left), len(right) - apart)
        x = left[:n] * np.uint64(_FACTOR) + right[apart: apart + n]
        return x ^ (x >> np.uint64(31))

    if len(chars) < Q:
        return np.zeros(0, np.uint64)
    one = chars.astype(np.uint64)
    two = joined(one, one, 1)
    four = joined(two, two, 2)
    return joined(joined(four, four, 4), four, 8) * np.uint64(_FACTOR)


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PassageIndex:
    """Where each q-gram of a block of items occurs."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        hashes = [gram_hashes(_chars(t)) for t in self.texts]
        sizes = [len(h) for h in hashes]
        flat = np.concatenate(hashes + [np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(items)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes] + [np.zeros(0, np.int64)])[order].astype(np.int64)
        self.grams, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - _TABLE_BITS)] = True
        self.length = np.array([min(WINDOW, len(t)) for t in self.texts], np.int64)
        self.budget = self.length // CHARS_PER_EDIT
        #: Shared q-grams that a window within its edit budget has at least.
        self.least = self.length + 1 - Q * (self.budget + 1)

    def hits(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place in ``chars`` that begins a q-gram of an item: place, item, place in the item."""
        grams = gram_hashes(chars)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _TABLE_BITS)])
        if not len(self.grams) or not len(at):
            return (np.zeros(0, np.int64),) * 3
        k = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[k] == grams[at]
        at, k = at[real], k[real]
        times = self.times[k]
        entry = np.repeat(self.first[k] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[entry], self.place[entry]

    def candidates(self, chars: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, place, place in the item) of windows with enough shared q-grams in one diagonal band."""
        at, item, place = self.hits(chars)
        enough = np.bincount(item, minlength=len(self.ids))[item] >= self.least[item]
        at, item, place = at[enough], item[enough], place[enough]
        # Bands of width 2e + 1 begin every e + 1 diagonals, so any e + 1 neighbouring diagonals share one.
        step = self.budget[item] + 1
        diagonal = at - place + WINDOW + len(chars)
        band = diagonal // step
        at, item, place, band = (np.concatenate(x) for x in ((at, at), (item, item), (place, place), (band, band - 1)))
        order = np.lexsort((at, band, item))
        at, item, place, band = at[order], item[order], place[order], band[order]
        last = np.arange(len(at)) + self.least[item] - 1
        inside = last < len(at)
        first, last = np.flatnonzero(inside), last[inside]
        close = ((item[first] == item[last]) & (band[first] == band[last])
                 & (at[last] - at[first] <= self.length[item[first]] - Q + self.budget[item[first]]))
        yield from zip(item[first[close]].tolist(), at[first[close]].tolist(), place[first[close]].tolist())

    def edits(self, item: int, text: str, at: int, place: int) -> int | None:
        """Fewest edits of a window of the item that holds ``place``, around that diagonal; None above budget."""
        length, budget, source = int(self.length[item]), int(self.budget[item]), self.texts[item]
        best = None
        for start in range(max(0, place + Q - length), min(place, len(source) - length) + 1):
            low = at - place + start - 2 * budget
            found = banded_distance(source[start: start + length], text, low, 4 * budget + 1, budget)
            if found is not None and (best is None or found < best):
                best = found
            if best == 0:
                break
        return best


def banded_distance(window: str, text: str, low: int, width: int, budget: int) -> int | None:
    """Edits that turn ``window`` into some part of ``text`` along the ``width`` diagonals from ``low`` on."""
    far = budget + 1
    row = [0 if 0 <= low + d <= len(text) else far for d in range(width)]
    for i, c in enumerate(window):
        new = []
        for d in range(width):
            j = low + i + d  # the character this diagonal pairs with c
            cost = row[d] + (text[j] != c) if 0 <= j < len(text) else far
            if d + 1 < width:
                cost = min(cost, row[d + 1] + 1)
            if d and j >= 0:
                cost = min(cost, new[d - 1] + 1)
            new.append(cost if 0 <= j + 1 <= len(text) else far)
        row = new
        if min(row) > budget:
            return None
    return min(row)


def find_passages(index: PassageIndex, texts: list[str]) -> Iterator[tuple[int, int, int]]:
    """(position in ``texts``, item id, edits) of every text and item that share a passage."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    whole, found = "\0".join(texts), {}
    for item, at, place in index.candidates(_chars(whole)):
        i = int(np.searchsorted(starts, at, "right")) - 1
        if found.get((i, item)) is None:
            found[i, item] = index.edits(item, texts[i], at - int(starts[i]), place)
    for (i, item), edits in found.items():
        if edits is not None:
            yield i, index.ids[item], edits


def _portions(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Plain texts in groups of bounded size; a very long text comes in overlapping parts."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - 2 * WINDOW), CHARS_AT_ONCE):
            part = text[start: start + CHARS_AT_ONCE + 2 * WINDOW]
            owners, parts, size = owners + [i], parts + [part], size + len(part)
            if size >= CHARS_AT_ONCE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


class ShortItems:
    """Items too short for edits: found as they are, from word to word."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.ids: dict[str, list[int | None]] = {}
        for i, text in items:
            self.ids.setdefault(f" {text} ", []).append(i)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for text in self.ids:
            found.add_word(text, text)
        found.make_automaton()
        return found

    def inside(self, text: str) -> set[int | None]:
        return {i for _, item in self.automaton.iter(f" {text} ") for i in self.ids[item]} if self.ids else set()


def _leaks(texts: list[str | None], index: PassageIndex, short: ShortItems) -> list[list[dict]]:
    """For each text, the items whose passages it holds, with their edits."""
    texts = list(map(plain, texts))
    leaks: list[dict] = [dict.fromkeys(short.inside(t), 0) for t in texts]
    for owners, parts in _portions(texts):
        for i, item, edits in find_passages(index, parts):
            row = leaks[owners[i]]
            row[item] = min(edits, row.get(item, edits))
    return [[{"item_id": k, "edits": v} for k, v in sorted(x.items(), key=lambda r: (r[0] is None, r[0]))] for x in leaks]


def passage_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[tuple[PassageIndex, ShortItems]]:
    """Indexes over the benchmark, each over items of about ``block_chars`` characters in all.

    Items under ``LEAST_LENGTH`` characters are for exact search.  A single word
    names no passage, and neither does a null or empty text; such items are left out.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        kept = sorted(((r["item_id"], plain(r["text"])) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        yield (PassageIndex([(i, t) for i, t in kept if len(t) >= LEAST_LENGTH]),
               ShortItems([(i, t) for i, t in kept if len(t) < LEAST_LENGTH and " " in t]))


def leaks_of(text: Column, block: tuple[PassageIndex, ShortItems], spark: SparkSession) -> Column:
    """The items of a block whose passages a text column holds, as an array of (item_id, edits)."""
    shared, kind = spark.sparkContext.broadcast(block), pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array(_leaks(texts.to_pylist(), *shared.value), kind)

    return F.arrow_udf(search, "array<struct<item_id: long, edits: int>>")(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage: doc_id, item_id, edits.

    Null and empty texts share nothing; of repeated rows each is reported.  Items
    without an id are reported with a null one.
    """
    spark, parts = docs.sparkSession, []
    for block in passage_blocks(benchmark):
        # Stored block by block, so that tasks hold one index at a time.
        parts.append(stored(docs.select("doc_id", F.explode(leaks_of(F.col("text"), block, spark)).alias("leak")).select("doc_id", "leak.*"), "leaks"))
    return reduce(DataFrame.unionByName, parts)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    for i, block in enumerate(passage_blocks(benchmark)):
        docs = (stored(docs, "searched") if i else docs).where(F.size(leaks_of(F.col("text"), block, docs.sparkSession)) == 0)
    return docs


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and of which items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
