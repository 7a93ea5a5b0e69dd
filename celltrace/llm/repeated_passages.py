"""Remove every byte of a text that lies in a 100-byte passage found earlier in the corpus.

Equal passages choose the same anchor: the 48 bytes of least hash inside them.
Neighbouring passages with one anchor form a segment, and only segments whose
anchors are equal can hold equal passages, so segments are dealt out by anchor.
A segment equal to an earlier one is repeated as a whole.  Different segments
with one anchor are compared by merging the Burrows-Wheeler transforms of their
bytes, which finds the passages they share.

An anchor inside very common text has segments without bound.  Those are divided
by the anchor's place in the passage: what is left then agrees in all but a few
bytes, so copies are plentiful and different pieces few.

Texts are compared as they came in; what is removed from one does not change
what counts as repeated in another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.corpus import read_table, stored
from celltrace.llm.interleaved_bwt import repeated

PASSAGE = 100
ANCHOR = 48
BYTES_AT_ONCE = 1 << 21
MERGE_BYTES = 1 << 19
CROWD = 2_000
FILTER_BITS = 26
PIECE = 6

_PLACE_BITS = 24
_VALUES = np.random.default_rng(0).integers(1, 1 << 63, 256).astype(np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int) -> np.ndarray:
    out = np.full(3 * BYTES_AT_ONCE, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(int(_FACTOR)), _powers(pow(int(_FACTOR), -1, 1 << 64))

KEY = ["doc", "tie"]
SEGMENT = "doc long, tie long, anchor long, whole long, start long, lead int, passages int"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    return h ^ (h >> np.uint64(29))


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of the texts that meet at ``bounds``: anchor hash, hash of the whole, start, bytes before the anchor, number of passages.

    No passage lies across a bound.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _POWERS[: len(data)], dtype=np.uint64)])
    grams = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSES[: len(data) - ANCHOR + 1])
    # The least hash of each passage with its place; of equal ones the last place.
    last = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~last) | (last - np.arange(len(grams), dtype=np.uint64))
    width, reach = PASSAGE - ANCHOR + 1, 1
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    if width > reach:
        least = np.minimum(least[: -(width - reach)], least[width - reach:])
    begins = np.concatenate([[True], least[1:] != least[:-1]])
    begins[bounds[:-1]] = True
    begins[bounds[1:-1] - PASSAGE + 1] = True  # from here on a passage would cross the bound
    first = np.flatnonzero(begins)
    count = np.diff(np.append(first, len(least)))
    inside = first + PASSAGE <= bounds[np.searchsorted(bounds, first, "right")]
    first, count = first[inside], count[inside]
    whole = _mixed((sums[first + count + PASSAGE - 1] - sums[first]) * _INVERSES[first] + count.astype(np.uint64))
    anchor = (last - (least[first] & last)).astype(np.int64)
    return grams[anchor], whole, first, anchor - first, count


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of every text, many texts at a time; a very long one comes in overlapping parts."""
    for batch in batches:
        texts, at = [t.as_py() for t in batch["text"].cast(pa.binary())], 0
        waiting, size = [], 0
        for i, text in enumerate(texts):
            for start in range(0, len(text) - PASSAGE + 1, BYTES_AT_ONCE):
                part = text[start: start + BYTES_AT_ONCE + PASSAGE - 1]
                waiting.append((i, start, part))
                size += len(part)
                if size >= BYTES_AT_ONCE:
                    yield _segment_rows(batch, waiting)
                    waiting, size = [], 0
        if waiting:
            yield _segment_rows(batch, waiting)


def _segment_rows(batch: pa.RecordBatch, parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    bounds = np.cumsum([0] + [len(p) for _, _, p in parts])
    anchor, whole, first, lead, count = segments(np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), bounds)
    part = np.searchsorted(bounds, first, "right") - 1
    owner, offset = (np.array([p[k] for p in parts], np.int64)[part] for k in (0, 1))
    return pa.RecordBatch.from_pydict({
        "doc": batch["doc"].take(pa.array(owner)), "tie": batch["tie"].take(pa.array(owner)), "anchor": pa.array(anchor.view(np.int64)),
        "whole": pa.array(whole.view(np.int64)), "start": pa.array(first - bounds[part] + offset),
        "lead": pa.array(lead.astype(np.int32)), "passages": pa.array(count.astype(np.int32))})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed one by one: they move to their segments, and again to what is removed from them."""
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_pydict({**{c: batch[c] for c in ("doc_id", *KEY)}, "n_bytes": pa.array(map(len, texts), pa.int64()),
                                          "packed": pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())})


def _unpacked(packed: bytes, n_bytes: int) -> bytes:
    return pa.decompress(packed, n_bytes, "zstd", asbytes=True) if n_bytes else b""


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each wanted segment, as segments whose anchor is what all passages of a piece have in common."""
    schema = pa.schema([(n, pa.int32() if n in ("lead", "passages") else pa.int64()) for n in ("doc", "tie", "anchor", "whole", "start", "lead", "passages")])
    for batch in batches:
        for row in batch.to_pylist():
            text, out = _unpacked(row["packed"], row["n_bytes"]), []
            for s in row["wanted"]:
                place, least = s["start"] + s["lead"], s["lead"] - s["passages"] + 1  # of the anchor; bytes before it in the last passage
                for group in range(least // PIECE, s["lead"] // PIECE + 1):
                    most = min(s["lead"], group * PIECE + PIECE - 1)
                    start, count = place - most, most - max(least, group * PIECE) + 1
                    common = text[place - group * PIECE: place - group * PIECE - PIECE + 1 + PASSAGE]
                    hashes = np.array([xxhash.xxh3_64_intdigest(common, group),
                                       xxhash.xxh3_64_intdigest(text[start: start + count + PASSAGE - 1], most)], np.uint64).view(np.int64)
                    out.append((row["doc"], row["tie"], *hashes.tolist(), start, most, count))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted segment."""
    for batch in batches:
        out = {k: [] for k in ("anchor", "doc", "tie", "start", "bytes")}
        for row in batch.to_pylist():
            text = _unpacked(row["packed"], row["n_bytes"])
            for s in row["wanted"]:
                for k, v in (("anchor", s["anchor"]), ("doc", row["doc"]), ("tie", row["tie"]), ("start", s["start"]),
                             ("bytes", text[s["start"]: s["start"] + s["passages"] + PASSAGE - 1])):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "bytes" else pa.int64()) for k, v in out.items()})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated passages among segments that come sorted by anchor, a few megabytes at a time."""
    held: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= MERGE_BYTES and row["anchor"] != held[-1]["anchor"]:
                yield _shared_spans(held)
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield _shared_spans(held)


def _shared_spans(rows: list[dict]) -> pa.RecordBatch:
    doc, tie, start = (np.array([r[k] for r in rows], np.int64) for k in ("doc", "tie", "start"))
    string, offset, block = repeated([r["bytes"] for r in rows], PASSAGE)
    place = start[string] + offset
    order = np.lexsort((place, tie[string], doc[string], block))
    later = order[1:][block[order][1:] == block[order][:-1]]  # all but the first of each block
    later = later[np.lexsort((offset[later], string[later]))]
    s, p = string[later], place[later]
    new = np.concatenate([[True], (np.diff(s) != 0) | (np.diff(p) != 1)])[: len(s)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(s))[: len(first)] - 1
    return pa.RecordBatch.from_pydict({"doc": doc[s[first]], "tie": tie[s[first]], "start": p[first], "end": p[last] + PASSAGE})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, packed, n_bytes, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "packed", "n_bytes", "spans"))):
            data, merged = _unpacked(packed, n_bytes), []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["end"])
                else:
                    merged.append([s["start"], s["end"]])
            kept, at = [], 0
            for start, end in merged:
                kept.append(data[at:start])
                at = end
            kept = b"".join([*kept, data[at:]])
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(merged),
                         "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept.decode("utf-8", "replace")})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")]
                                                                + [("kept_sha256", pa.string()), ("kept", pa.string())]))


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor, n = np.unique(batch["anchor"].to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_pydict({"anchor": anchor, "n": n})


def _filter_of(anchors: DataFrame) -> np.ndarray:
    """One bit for each value of an anchor's first ``FILTER_BITS`` bits, set if any of the anchors has it.

    Its size is fixed.  The more anchors there are the more others pass as well.
    """
    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    words = anchors.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _passing(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot = batch["anchor"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        yield batch.filter(pa.array((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)))


def _shared(texts: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> tuple[DataFrame, DataFrame]:
    """Spans of segments that equal an earlier one, and the first of each kind where an anchor has several ``kinds``.

    Segments are found twice rather than stored: they take more room than the
    texts.  The second time, a filter keeps most that are alone with their anchor
    from leaving their task.
    """
    several = stored(texts.mapInArrow(lambda b: _count_anchors(find(b)), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
                     .where("n > 1").select("anchor"), "shared-anchors")
    bits = texts.sparkSession.sparkContext.broadcast(_filter_of(several))
    shared = stored(texts.mapInArrow(lambda b: _passing(find(b), bits.value), SEGMENT).join(several, "anchor"), "shared-segments")
    kinds = stored(shared.groupBy("anchor", "whole").agg(F.min(F.struct(*KEY, "start", "lead", "passages")).alias("first")), "kinds-of-segments")
    earlier = F.struct("first.doc", "first.tie", "first.start") < F.struct(*KEY, "start")
    copied = shared.join(kinds, ["anchor", "whole"]).where(earlier).select(
        *KEY, "start", (F.col("start") + F.col("passages") + PASSAGE - 1).alias("end"))
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    return copied, stored(kinds.join(mixed, "anchor").select("anchor", "kinds", "first.*"), "mixed-segments")


def _with_text(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Packed texts with the list of their ``wanted`` segments."""
    wanted = segments.groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "start", "lead", "passages")).alias("wanted"))
    return texts.join(wanted, KEY)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every row without its repeated passages: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Documents count in order of doc_id, those without one first; rows of one
    doc_id by the hash of their text.  Rows that repeat both are one document
    and get the same result.  A character cut in half shows as a replacement
    mark in ``kept``; the checksum is of the bytes themselves.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"))
    # Where every id names one row, nothing else is needed to tell texts apart, and segments stay short.
    unique = keyed.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
    keyed = keyed.withColumn("tie", F.lit(0).cast("long") if unique else F.xxhash64("text"))
    long_ones = keyed.where(F.octet_length("text") >= PASSAGE)
    packed = [d.mapInArrow(_pack, "doc_id long, doc long, tie long, n_bytes long, packed binary") for d in (keyed, long_ones)]
    copied, mixed = _shared(long_ones.select(*KEY, "text"), _find_segments)
    crowded = mixed.where(F.col("kinds") > CROWD)
    if not crowded.isEmpty():
        copied_pieces, pieces = _shared(_with_text(packed[1], crowded), _divide)
        copied, mixed = copied.unionByName(copied_pieces), mixed.where(F.col("kinds") <= CROWD).unionByName(pieces)
    cut = _with_text(packed[1], mixed).mapInArrow(_cut_out, "anchor long, doc long, tie long, start long, bytes binary")
    compared = (cut.repartition("anchor").dropDuplicates(["anchor", *KEY, "start"]).sortWithinPartitions("anchor")
                .mapInArrow(_compare, "doc long, tie long, start long, end long"))
    spans = (copied.unionByName(stored(compared, "repeated-spans")).groupBy(*KEY)
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return packed[0].join(spans, KEY, "left").select("doc_id", "packed", "n_bytes", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of the rest."""
    return remove_repeated(read_table(spark, data_dir, "documents")).drop("kept")
