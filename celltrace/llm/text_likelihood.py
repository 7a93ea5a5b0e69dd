"""Score texts by their probability under a model of words and of the pieces that words are made of.

A text is a sequence of words that an end closes.  A word seen in training has
its relative frequency, less a discount; the discounts together are the chance
of writing a word piece by piece, in any of its segmentations.  So every word has
a probability, whether it was seen or not, and all texts together have
probability one.

The pieces come from an existing vocabulary.  Its scores only rank them, so they
are where the piece probabilities start; expectation maximisation over all
distinct training words then fits them to the corpus.

Each distinct word of the corpus is scored once.  Documents meet these scores by
a join on the word; the most frequent words, which could be hot keys there,
travel to every task instead, no more than ``COMMON`` of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.corpus import read_table, stored
from celltrace.llm.piece_lattice import Pieces, expected_pieces, lattices_of, log_probabilities, read_pieces

COMMON = 200_000
HELD_WORDS = 500_000
TEXTS_AT_ONCE = 512
PASSES = 2

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Totals:
    """What the training documents hold: documents (each has one end), words, distinct words, and the discount."""

    documents: int
    words: int
    distinct: int
    discount: float

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    @property
    def types(self) -> int:
        return self.distinct + (self.documents > 0)

    def base(self, n: np.ndarray | int) -> np.ndarray:
        """log10 of the plain smoothed frequency of a token seen ``n`` times."""
        return np.log10((np.asarray(n) + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def word(self, n: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of words seen ``n`` times, with ``spelled`` the natural log of writing them in pieces."""
        new = math.log(self.discount * (self.distinct + 1)) + spelled
        seen = np.log(np.maximum(n - self.discount, 1e-300))
        return np.where(n > 0, np.logaddexp(seen, new), new) / math.log(10) - math.log10(self.tokens + 1)

    @property
    def end(self) -> float:
        """log10 probability of the end; one more end than was seen counts, so it is possible without any documents."""
        return math.log10((self.documents + 1 - self.discount) / (self.tokens + 1))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z in lower case."""
    return (text or b"").translate(_LOWER).split()  # on the six ASCII white-space characters


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(all_), pa.binary()), "times": pa.array(list(all_.values()), pa.int64()),
                                           "n": pa.array([learned[w] for w in all_], pa.int64())})

    all_, learned = Counter(), Counter()
    for batch in batches:
        for text, held_out in zip(batch["text"].cast(pa.binary()), batch["held_out"].to_pylist()):
            words = words_of(text.as_py())
            all_.update(words)
            if not held_out:
                learned.update(words)
            if len(all_) > HELD_WORDS:
                yield rows()
                all_.clear()
                learned.clear()
    if all_:
        yield rows()


def _used_pieces(batches: Iterator[pa.RecordBatch], pieces: Pieces, logp: np.ndarray) -> Iterator[pa.RecordBatch]:
    lattices, used = lattices_of(pieces), np.zeros(len(logp))
    for batch in batches:
        used += expected_pieces(batch["word"].cast(pa.string()).to_pylist(), lattices, logp)
    at = np.flatnonzero(used)
    yield pa.RecordBatch.from_pydict({"piece": pa.array(at), "used": pa.array(used[at])})


def fit_pieces(words: DataFrame, pieces: Pieces, passes: int = PASSES) -> np.ndarray:
    """Natural log of each piece's probability, fitted to distinct words in ``passes`` passes over them."""
    p = 1 / (np.arange(len(pieces.texts)) + 2.7)  # frequencies fall about so with the rank
    logp = np.log(p / p.sum())
    for _ in range(passes):
        found = words.mapInArrow(lambda b, logp=logp: _used_pieces(b, pieces, logp), "piece long, used double")
        used = np.full(len(logp), 0.1)
        for r in found.groupBy("piece").agg(F.sum("used").alias("used")).collect():  # a row for each piece at most
            used[r["piece"]] += r["used"]
        logp = np.log(used / used.sum())
    return logp


def _score_words(batches: Iterator[pa.RecordBatch], pieces: Pieces, logp: np.ndarray, totals: Totals) -> Iterator[pa.RecordBatch]:
    lattices = lattices_of(pieces)
    for batch in batches:
        n = batch["n"].to_numpy()
        spelled = log_probabilities(batch["word"].cast(pa.string()).to_pylist(), lattices, logp)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals.base(n)), pa.array(totals.word(n, spelled))],
                                         names=["word", "times", "n", "base", "score"])


def score_words(docs: DataFrame, held_out: Column, pieces: Pieces, passes: int = PASSES) -> tuple[DataFrame, Totals]:
    """Every distinct word with its frequency, its training frequency n, and both its scores; and the totals."""
    texts = docs.select("text", held_out.alias("held_out"))
    words = stored(texts.mapInArrow(_frequencies, "word binary, times long, n long").groupBy("word")
                   .agg(F.sum("times").alias("times"), F.sum("n").alias("n")), "word-frequencies")
    seen = words.agg(F.sum("n"), *(F.count_if(F.expr(k)) for k in ("n > 0", "n = 1", "n = 2"))).first()
    # The share that once-seen words lose, estimated from how many were seen once and twice.
    discount = min(0.9, max(0.1, seen[2] / (seen[2] + 2 * seen[3]))) if seen[2] else 0.5
    totals = Totals(texts.where("NOT held_out").count(), seen[0] or 0, seen[1], discount)
    logp = fit_pieces(words.where("n > 0").select("word"), pieces, passes)
    return stored(words.mapInArrow(lambda b: _score_words(b, pieces, logp, totals),
                                   "word binary, times long, n long, base double, score double"), "word-scores"), totals


def common_words(words: DataFrame, most: int) -> tuple[dict[bytes, int], np.ndarray]:
    """The most frequent words, never more than ``most``: their places, and per place (known, base, score).

    Frequencies are put in classes, eight to each power of two; as many whole
    classes are taken from the top as fit.
    """
    classed = words.withColumn("class", F.floor(F.log2("times") * 8))
    least, seen = None, 0
    for r in sorted(classed.groupBy("class").count().collect(), reverse=True):
        seen += r["count"]
        if seen > most:
            break
        least = r["class"]
    if least is None:
        return {}, np.zeros((0, 3))
    table = classed.where(F.col("class") >= least).select("word", "n", "base", "score").toArrow()
    return ({w: i for i, w in enumerate(table["word"].to_pylist())},
            np.column_stack([table["n"].to_numpy() > 0, table["base"].to_numpy(), table["score"].to_numpy()]))


def _score_documents(batches: Iterator[pa.RecordBatch], common: tuple[dict[bytes, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per document: its number of words, the sums over its common words, and the frequencies of its other words."""
    row, (places, values) = TaskContext.get().partitionId() << 40, common
    values = np.vstack([values, np.zeros(3)])  # the last place is that of all other words
    rare_type = pa.list_(pa.struct({"word": pa.binary(), "times": pa.int64()}))
    for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
        sums, sizes, rare = np.zeros((batch.num_rows, 3)), [], []
        for i, text in enumerate(batch["text"].cast(pa.binary())):
            words = words_of(text.as_py())
            found = [places.get(w, -1) for w in words]
            sums[i] = values[found].sum(axis=0) if found else 0
            sizes.append(len(words))
            rare.append([{"word": w, "times": n} for w, n in Counter(w for w, p in zip(words, found) if p < 0).items()])
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(range(row, row + batch.num_rows), pa.int64()), "doc_id": batch["doc_id"], "held_out": batch["held_out"],
            "words": pa.array(sizes, pa.int64()), "known": pa.array(sums[:, 0].astype(np.int64)), "base": pa.array(sums[:, 1]),
            "score": pa.array(sums[:, 2]), "rare": pa.array(rare, rare_type)})
        row += batch.num_rows


def score_texts(docs: DataFrame, held_out: Column, pieces: Pieces, passes: int = PASSES, most_common: int = COMMON) -> DataFrame:
    """Log10 probability of every row's ``text`` under a model learned from the rows that are not ``held_out``.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens seen
    in training), train_tokens, base_score (smoothed frequencies alone), score.  A
    null or empty text is only its end.  Repeated rows count and are scored each.
    Without training rows, only pieces and their ranks speak.
    """
    words, totals = score_words(docs, held_out, pieces, passes)
    common = docs.sparkSession.sparkContext.broadcast(common_words(words, most_common))
    scored = stored(docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        lambda b: _score_documents(b, common.value), "row long, doc_id long, held_out boolean, words long, known long, base double, "
        "score double, rare array<struct<word: binary, times: long>>"), "text-scores")
    times = F.col("times")
    rest = (scored.select("row", F.inline("rare")).join(words.select("word", "n", "base", "score"), "word").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare_known"), F.sum(times * F.col("base")).alias("rare_base"),
                 F.sum(times * F.col("score")).alias("rare_score")))

    def whole(name: str, end: float) -> Column:
        return F.col(name) + F.coalesce("rare_" + name, F.lit(0)) + F.lit(end)

    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"), whole("known", int(totals.documents > 0)).cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), whole("base", float(totals.base(totals.documents))).alias("base_score"),
        whole("score", totals.end).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model learned from four fifths of them, chosen by a checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), held_out, read_pieces("piece_bpe_32k.model"))
