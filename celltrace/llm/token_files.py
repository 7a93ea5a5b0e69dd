"""Write a corpus as token ids in Arrow files of equal-length sequences, and read it back.

A folder of shards holds the corpus in ascending doc_id order.  A shard is a pair
of Arrow stream files with footer:

* ``*.tokens.arrow``: columns ``ids`` (fixed-size list of unsigned integers) and
  ``mask`` (fixed-size list of booleans, false on the padding of the shard's last
  sequence).  Every record batch but the last holds the same number of
  sequences, so sequence i lies at a computed place of the memory-mapped file.
* ``*.documents.arrow``: doc_id, first (place of its first id in the shard) and
  n_tokens, in the same order.

Each shard is written by one task under a name of its own; the table of shards
lists only those of tasks that Spark committed.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from celltrace.llm.corpus import new_location, read_table, stored
from celltrace.llm.vocabulary import load_tokenizer, vocabulary_file

SHARD_BYTES = 32 << 20
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
TEXTS_AT_ONCE = 256
PIECES_KEPT = 600_000

SHARDS = "path string, first_doc long, shard int, n_tokens long"

# White space next to white space, or of a rare kind; then only some blanks are limits.
_RUNS = ["  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
# Before a blank that has something other than white space on one side.
_LIMIT = re.compile(r"(?<=\S)(?= )|(?= \S)")
# A line end, a Latin word with its blank, and marks; an apostrophe may belong to letters after it.
_WORD = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@[-`{-~]*)")
# How the byte-level alphabet writes the characters of such words.
_BYTE_LETTERS = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in map(chr, range(0x20, 0x250))}


def cut_text(text: str) -> list[str]:
    """Cut a text where the tokenizer always starts a new piece, so the parts encode like the whole.

    Byte-level BPE attaches one blank to the word after it and keeps runs of
    white space together.  In most texts white space stands alone, and every
    blank and line end is a limit.
    """
    if "\0" in text or any(run in text for run in _RUNS):
        return _LIMIT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def _splits_words(definition: str) -> bool:
    """Whether the tokenizer always parts letters from marks, and no added token can lie in what ``_WORD`` matches."""
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    return (parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split["add_prefix_space"] and not any(_WORD.fullmatch(t["content"]) for t in parts["added_tokens"]))


@lru_cache(maxsize=1)
def encoder(definition: str, typecode: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids as an array's bytes, equal to encoding each text whole.

    A Python worker keeps it, and the pieces it used last, from task to task.  Most
    pieces are a word with marks after it.  Word and marks are remembered apart,
    and a word goes straight to the tokenizer's merges, as finding where it ends
    costs more than merging it.
    """
    tokenizer = load_tokenizer(definition)
    model, by_word = tokenizer.model, _splits_words(definition)

    @lru_cache(maxsize=PIECES_KEPT)
    def ids_of(piece: str) -> bytes:
        word = _WORD.fullmatch(piece) if by_word else None
        if word is None:
            return array(typecode, tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()
        if word[2] != piece:
            return b"".join([ids_of(part) for part in word.groups() if part])
        return array(typecode, [t.id for t in model.tokenize(piece.translate(_BYTE_LETTERS))]).tobytes()

    return lambda texts: [b"".join(map(ids_of, cut_text(t))) for t in texts]


def _sequences(ids: np.ndarray, n_tokens: int, length: int) -> pa.RecordBatch:
    """Whole sequences as one record batch; ids from ``n_tokens`` on are padding."""
    mask = pa.array(np.arange(len(ids)) < n_tokens)
    return pa.record_batch({"ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                            "mask": pa.FixedSizeListArray.from_arrays(mask, length)})


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int, length: int,
                 dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    """Encode one task's sorted documents into a shard; yields its line for the table of shards."""
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{root}/{uuid.uuid4().hex}"
    encode, end = encoder(definition, dtype.char), np.array([end_id], dtype).tobytes()
    block = length * SEQUENCES_PER_BATCH * dtype.itemsize
    schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
    index_schema = pa.schema({"doc_id": pa.int64(), "first": pa.int64(), "n_tokens": pa.int64()})
    waiting, total, first_doc, shard = bytearray(), 0, None, None
    batches = (b for b in batches if b.num_rows)
    head = next(batches, None)
    if head is None:
        return
    first_doc, shard = head["doc_id"][0].as_py(), head["shard"][0].as_py()
    store.create_dir(root, recursive=True)
    with store.open_output_stream(name + ".tokens.arrow") as t, ipc.new_file(t, schema) as tokens, \
            store.open_output_stream(name + ".documents.arrow") as d, ipc.new_file(d, index_schema) as index:
        for batch in (part for b in _chain(head, batches) for part in _parts(b)):
            sizes = []
            for ids in encode([x or "" for x in batch["text"].to_pylist()]):
                waiting += ids + end
                sizes.append(len(ids) // dtype.itemsize + 1)
            ends = total + np.cumsum(np.array(sizes, np.int64))
            index.write_batch(pa.record_batch([batch["doc_id"], pa.array(ends - sizes), pa.array(sizes, pa.int64())],
                                              schema=index_schema))
            total = int(ends[-1])
            while len(waiting) >= block:
                ids = np.frombuffer(bytes(waiting[:block]), dtype)
                tokens.write_batch(_sequences(ids, len(ids), length))
                del waiting[:block]
        rest = np.frombuffer(bytes(waiting), dtype)
        if len(rest):
            padded = np.zeros(-(-len(rest) // length) * length, dtype)
            padded[: len(rest)] = rest
            tokens.write_batch(_sequences(padded, len(rest), length))
    yield pa.RecordBatch.from_pydict({"path": [name], "first_doc": pa.array([first_doc], pa.int64()),
                                      "shard": pa.array([shard], pa.int32()), "n_tokens": [total]})


def _chain(head: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield head
    yield from rest


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
        yield batch.slice(at, TEXTS_AT_ONCE)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int, length: int = SEQUENCE_LENGTH,
                      shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode ``text`` of every row into shards under ``folder``; returns the table of shards.

    Rows are dealt into ranges of doc_id (rows without one come first; rows of
    one doc_id follow the hash of their text).  A null text is empty and leaves
    only ``end_id``, which closes every document.  Ids take two bytes when the
    vocabulary allows it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dtype = np.dtype("u2") if max(load_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else np.dtype("u4")
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange(1 + size // shard_bytes, "doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
               .select("doc_id", "text", F.spark_partition_id().alias("shard")))
    return stored(ordered.mapInArrow(
        lambda batches: _write_shard(batches, folder, definition, end_id, length, dtype), SHARDS), "token-shards")


def open_sequences(path: str) -> ipc.RecordBatchFileReader:
    """Random access to a shard's sequences; on a local disk the file is memory-mapped, not read."""
    store, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    local = isinstance(store, fs.LocalFileSystem)
    return ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))


def sequence(reader: ipc.RecordBatchFileReader, i: int, per_batch: int = SEQUENCES_PER_BATCH) -> tuple[np.ndarray, pa.Array]:
    """Sequence ``i`` of a shard: its ids, as a view of the file, and its mask."""
    batch = reader.get_batch(i // per_batch)
    return batch["ids"][i % per_batch].values.to_numpy(), batch["mask"][i % per_batch].values


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for shard in batch.to_pylist():
            local = isinstance(store, fs.LocalFileSystem)
            source = pa.memory_map if local else store.open_input_file
            tokens = ipc.open_file(source(shard["path"] + ".tokens.arrow"))
            index = ipc.open_file(source(shard["path"] + ".documents.arrow"))
            blocks, at, held, held_from = range(tokens.num_record_batches), 0, np.zeros(0, "<u4"), 0
            for i in range(index.num_record_batches):
                part = index.get_batch(i)
                sums = []
                for first, n in zip(part["first"].to_pylist(), part["n_tokens"].to_pylist()):
                    crc = 0
                    while n:  # a document may span several blocks
                        if first >= held_from + len(held):
                            held_from += len(held)
                            block = tokens.get_batch(blocks[at])
                            held, at = block["ids"].flatten().to_numpy()[block["mask"].flatten().to_numpy(False)].astype("<u4"), at + 1
                        piece = held[first - held_from: first - held_from + n]
                        crc, first, n = zlib.crc32(piece, crc), first + len(piece), n - len(piece)
                    sums.append(crc)
                starts = part["first"].to_numpy() + shard["start"]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "start": pa.array(starts), "n_tokens": part["n_tokens"],
                                                  "ids_crc32": pa.array(sums, pa.int64())})


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Per document of the shards: doc_id, start in the whole corpus, n_tokens and the crc32 of its ids.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    # One short row per shard meets here, to add up where each begins.
    earlier = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    tasks = max(1, shards.count())
    return placed.repartition(tasks, "shard").mapInArrow(
        lambda batches: _read_shards(batches, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and report what the files hold."""
    folder = new_location(docs.sparkSession, "tokens")
    shards = write_token_files(docs, vocabulary_file(vocabulary), folder, end_id)
    return read_token_files(shards, folder)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return tokenized(read_table(spark, data_dir, "documents"))
