"""Count tokens per document without producing ids: pieces per distinct word, times its frequency.

The tokenizer drops white space and never joins text across it, so white space
splits a document into pre-tokens whose piece counts add up.  Each distinct
pre-token of the corpus is tokenised once.  Documents then meet those counts by
a join on the pre-token: the most frequent ones, at most ``COMMON`` of them,
travel to every task as a dictionary; all others are shuffled, and by their
rarity none of them can be a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.corpus import read_table, stored
from celltrace.llm.vocabulary import load_tokenizer, vocabulary_file

COMMON = 300_000
HELD_WORDS = 1_000_000
TEXTS_AT_ONCE = 512


def _words(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    for text in batch["text"].cast(pa.binary()):
        yield (text.as_py() or b"").split()  # on the six ASCII white-space characters


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    counts: Counter = Counter()
    for batch in batches:
        for words in _words(batch):
            counts.update(words)
            if len(counts) > HELD_WORDS:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def _pieces(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition)
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            encoded = tokenizer.encode_batch_fast(part["word"].cast(pa.string()).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_pydict({"word": part["word"], "n": part["n"], "pieces": pa.array([len(e) for e in encoded], pa.int64())})


def word_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """Every distinct word of ``text``, its frequency n in the corpus and its number of pieces."""
    words = docs.select("text").mapInArrow(_frequencies, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(words.mapInArrow(lambda b: _pieces(b, definition), "word binary, n long, pieces long"), "word-pieces")


def common_words(pieces: DataFrame, most: int) -> dict[bytes, int]:
    """Piece counts of the most frequent words, never more than ``most`` of them.

    Frequencies are put in classes, eight to each power of two; as many whole
    classes are taken from the top as fit.
    """
    classed = pieces.withColumn("class", F.floor(F.log2("n") * 8))
    least, seen = None, 0
    for r in sorted(classed.groupBy("class").count().collect(), reverse=True):
        seen += r["count"]
        if seen > most:
            break
        least = r["class"]
    if least is None:
        return {}
    table = classed.where(F.col("class") >= least).select("word", "pieces").toArrow()
    return dict(zip(table["word"].to_pylist(), table["pieces"].to_pylist()))


def _count_documents(batches: Iterator[pa.RecordBatch], common: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document: pieces of its common words, and the frequencies of its other words."""
    row = TaskContext.get().partitionId() << 40
    rare_type = pa.list_(pa.struct({"word": pa.binary(), "n": pa.int64()}))
    for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
        known, rare = [], []
        for words in _words(batch):
            found = list(map(common.get, words))
            known.append(sum(filter(None, found)))
            rare.append([{"word": w, "n": n} for w, n in Counter(w for w, f in zip(words, found) if f is None).items()])
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(range(row, row + batch.num_rows), pa.int64()), "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
            "known": pa.array(known, pa.int64()), "rare": pa.array(rare, rare_type)})
        row += batch.num_rows


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048, most_common: int = COMMON) -> DataFrame:
    """Token count of every row's ``text``: doc_id, n_bytes, n_tokens, over_limit.

    A null or empty text has no tokens.  Repeated rows are counted each.
    """
    pieces = word_pieces(docs, definition)
    common = docs.sparkSession.sparkContext.broadcast(common_words(pieces, most_common))
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = stored(texts.mapInArrow(
        lambda b: _count_documents(b, common.value),
        "row long, doc_id long, n_bytes long, known long, rare array<struct<word: binary, n: long>>"), "token-counts")
    rest = (counted.select("row", F.inline("rare")).withColumnRenamed("n", "times")
            .join(pieces.select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others")))
    n_tokens = F.col("known") + F.coalesce("others", F.lit(0))
    return counted.join(rest, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token window."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
