"""Score toxicity by the nearest labelled documents under exact TF-IDF cosine.

The vector space holds the terms that labelled toxic documents use more than
others do: words, and beginnings of words, so that unseen forms still count.
One more term stands for the document itself and has the same weight everywhere;
it keeps a text with a single faint term apart from one full of them.

Labelled documents with equal vectors are one entry of the index.  Entries lie in
blocks, and every term knows its largest weight per block: blocks are read in
order of the score they could reach, until none left could change the nearest
neighbours.  The neighbours vote by similarity, a logistic curve fitted on
labelled documents turns the vote into a probability, and the nearest ones are
named as evidence.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.corpus import read_table, stored

LABELLED_DOCUMENTS = 20_000
TERMS = 3_000
LEAST_ASSOCIATION = 3.0
LEAST_DOCUMENTS = 3
DOCUMENT_WEIGHT = 2.0
NEIGHBOURS = 15
BLOCK = 8192
# A term that more than this share of a block's entries hold has its weights there as a full row.
FULL_ROW_SHARE = 0.015
EVIDENCE = 3
THRESHOLD = 0.3

_OUTSIDE_WORDS = string.punctuation + string.digits


def word_terms(word: str) -> tuple[str, ...]:
    """The terms a word counts for: itself, and its beginnings of four to six letters."""
    word = word.strip(_OUTSIDE_WORDS)
    return (word, *("^" + word[:n] for n in (4, 5, 6) if len(word) >= n)) if word else ()


class _Terms(dict):
    """Terms of each word, as numbers of a vocabulary or as strings without one."""

    def __init__(self, vocabulary: dict[str, int] | None) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.begins = {t.removeprefix("^")[:4] for t in vocabulary or ()}

    def __missing__(self, word: str) -> tuple:
        if self.vocabulary is None:
            terms = word_terms(word)
        elif word.strip(_OUTSIDE_WORDS)[:4] in self.begins:  # most words have no term
            terms = tuple(self.vocabulary[t] for t in word_terms(word) if t in self.vocabulary)
        else:
            terms = ()
        if len(self) > 200_000:
            self.clear()
        self[word] = terms
        return terms

    def count(self, text: str | None) -> Counter:
        found = Counter()
        for terms in filter(None, map(self.__getitem__, (text or "").lower().split())):
            found.update(terms)
        return found


@dataclass
class NeighbourIndex:
    """Labelled vectors as postings per term and block, with each block's largest weights."""

    idf: np.ndarray
    vectors: list[tuple[np.ndarray, np.ndarray]]
    toxic: np.ndarray
    count: np.ndarray
    example: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)
    most: np.ndarray = field(init=False)
    blocks: list = field(init=False)

    def __post_init__(self) -> None:
        n = -(-len(self.vectors) // BLOCK)
        self.most = np.zeros((len(self.idf), n), np.float32)
        self.blocks = []
        for b in range(n):
            part = self.vectors[b * BLOCK: (b + 1) * BLOCK]
            terms = np.concatenate([t for t, _ in part])
            weights = np.concatenate([w for _, w in part]).astype(np.float32)
            entry = np.repeat(np.arange(len(part)), [len(t) for t, _ in part])
            np.maximum.at(self.most[:, b], terms, weights)
            order = np.argsort(terms, kind="stable")
            frequent = np.flatnonzero(np.bincount(terms, minlength=len(self.idf)) > FULL_ROW_SHARE * len(part))
            row = np.full(len(self.idf), -1)
            row[frequent] = np.arange(len(frequent))
            full = np.zeros((len(frequent), len(part)), np.float32)
            in_full = row[terms] >= 0
            full[row[terms[in_full]], entry[in_full]] = weights[in_full]
            order = order[~in_full[order]]
            starts = np.searchsorted(terms[order], np.arange(len(self.idf) + 1))
            self.blocks.append((row, full, starts, entry[order], weights[order]))

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Unit vector of term counts; the last term is the document's own."""
        terms = np.array([*sorted(counts), len(self.idf) - 1], np.int64)
        times = np.array([*map(counts.__getitem__, terms[:-1].tolist()), 1], float)
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Entries that hold the nearest documents, most similar first, and their cosines.

        As many entries as it takes for ``NEIGHBOURS`` documents; ``skip`` is an
        entry of which one document does not count (the one asked about).
        """
        reach = weights @ self.most[terms]
        order = np.argsort(-reach, kind="stable")
        entries, cosines, least, at = np.zeros(0, np.int64), np.zeros(0), -1.0, 0
        while at < len(order) and reach[order[at]] + 1e-5 >= least:
            b = int(order[at])
            row, full, starts, entry, weight = self.blocks[b]
            size, rows = full.shape[1], row[terms]
            lo = starts[terms]
            n = starts[terms + 1] - lo
            places = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
            scores = np.bincount(entry[places], weight[places] * np.repeat(weights, n), size)
            scores = scores + weights[rows >= 0].astype(np.float32) @ full[rows[rows >= 0]]
            # An entry holds a document or more, so no more than this many entries can be needed.
            most = min(NEIGHBOURS + 1, size)
            near = np.flatnonzero(scores >= max(least, np.partition(scores, size - most)[size - most]))
            entries, cosines = np.append(entries, b * BLOCK + near), np.append(cosines, scores[near])
            best = np.lexsort((entries, -cosines))
            seen = np.cumsum(self.count[entries[best]] - (entries[best] == skip))
            enough = int(np.searchsorted(seen, NEIGHBOURS)) + 1
            entries, cosines = entries[best[:enough]], cosines[best[:enough]]
            if seen[-1] >= NEIGHBOURS:
                least = cosines[-1]
            at += 1
        return entries, cosines

    def vote(self, entries: np.ndarray, cosines: np.ndarray, skip: int = -1, skipped: int = 0) -> float:
        """Share of toxic documents among the neighbours, each weighed by its cosine's fourth power."""
        weight = np.maximum(cosines, 1e-3) ** 4
        one = entries == skip
        all_ = float((weight * (self.count[entries] - one)).sum())
        return float((weight * (self.toxic[entries] - one * skipped)).sum()) / all_ if all_ > 0 else 0.0

    def probability(self, vote: float) -> float:
        slope, shift = self.curve
        return float(1 / (1 + np.exp(-(slope * _odds(vote) + shift))))


def _odds(vote: np.ndarray | float) -> np.ndarray | float:
    return np.log((np.asarray(vote) + 0.01) / (1.01 - np.asarray(vote)))


def fit_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve from votes to labels, by Newton's method with a light pull towards (1, 0)."""
    x, at, pull = np.column_stack([_odds(votes), np.ones(len(votes))]), np.array([1.0, 0.0]), 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (labels - p) - pull * (at - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(2), slope)
        at = at + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return (max(float(at[0]), 0.05), float(at[1]))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = _Terms(None)
    for batch in batches:
        for toxic in (0, 1):
            df: Counter = Counter()
            for text, t in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                if t == toxic:
                    df.update(terms.count(text).keys())
            yield pa.RecordBatch.from_pydict({"term": pa.array(list(df), pa.string()), "toxic": pa.array([toxic] * len(df), pa.int32()),
                                              "n": pa.array(list(df.values()), pa.int64())})


def _document_vectors(batches: Iterator[pa.RecordBatch], vocabulary: dict[str, int]) -> Iterator[pa.RecordBatch]:
    terms = _Terms(vocabulary)
    for batch in batches:
        counts = [sorted(terms.count(t).items()) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                          "terms": pa.array([[k for k, _ in c] for c in counts], pa.list_(pa.int64())),
                                          "times": pa.array([[v for _, v in c] for c in counts], pa.list_(pa.int64()))})


def learn(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> tuple[dict[str, int], NeighbourIndex]:
    """Vocabulary and index from at most ``most`` labelled documents, chosen by a hash of their id.

    Held-out documents are left out, and so are labels without a document or a
    value.  Of contradictory labels the higher counts.  Without labelled
    documents every text gets the same low score.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled-texts")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n0, n1 = size.get(0, 0), size.get(1, 0)
    table = (sample.mapInArrow(_document_terms, "term string, toxic int, n long").groupBy("term")
             .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("in_toxic"), F.sum("n").alias("n")))
    share, rate = F.col("n") / (n0 + n1 + 1), F.col("in_toxic") / (n1 + 1) - (F.col("n") - F.col("in_toxic")) / (n0 + 1)
    chosen = (table.where(F.col("in_toxic") >= LEAST_DOCUMENTS)
              .withColumn("association", rate / F.sqrt(share * (1 - share) * (1 / (n0 + 1) + 1 / (n1 + 1))))
              .where(F.col("association") > LEAST_ASSOCIATION).orderBy(F.desc("association"), "term").limit(TERMS).collect())
    vocabulary = {r["term"]: i for i, r in enumerate(chosen)}
    idf = np.array([np.log((n0 + n1 + 1) / (r["n"] + 1)) for r in chosen] + [DOCUMENT_WEIGHT])
    rows = sample.mapInArrow(lambda b: _document_vectors(b, vocabulary),
                             "doc_id long, toxic int, terms array<long>, times array<long>").toPandas()
    return vocabulary, build_index(idf, rows)


def build_index(idf: np.ndarray, rows: pd.DataFrame, calibrate_on: int = 2_000) -> NeighbourIndex:
    """Index over labelled rows (doc_id, toxic, terms, times), equal vectors joined, with its curve fitted."""
    empty = NeighbourIndex(idf, [], *(np.zeros(0),) * 3)
    groups: dict[tuple, list] = {}
    for doc_id, toxic, terms, times in sorted(rows[["doc_id", "toxic", "terms", "times"]].itertuples(index=False), key=lambda r: r[0]):
        groups.setdefault((tuple(terms), tuple(times)), []).append((doc_id, toxic))
    if not groups:
        return empty
    # Vectors with the same leading terms lie together, which keeps the blocks' largest weights low.
    keys = sorted(groups)
    index = NeighbourIndex(idf, [empty.vector(Counter(dict(zip(*k)))) for k in keys], np.array([sum(t for _, t in groups[k]) for k in keys]),
                           np.array([len(groups[k]) for k in keys]), np.array([groups[k][0][0] for k in keys]))
    asked = [(i, t) for i, k in enumerate(keys) for _, t in groups[k]]
    asked = asked[:: max(1, len(asked) // calibrate_on)]
    votes = [index.vote(*index.nearest(*index.vectors[i], skip=i), skip=i, skipped=t) for i, t in asked]
    index.curve = fit_curve(np.array(votes), np.array([t for _, t in asked], float))
    return index


def _scores(texts: pa.Array, terms: _Terms, index: NeighbourIndex, known: dict) -> list[dict]:
    out = []
    for text in texts.to_pylist():
        counts = terms.count(text)
        key = np.array(sorted(counts.items()), np.uint32).tobytes()  # a tenth of the room that tuples take
        if key not in known:
            if len(known) > 20_000:
                known.clear()
            entries, cosines = index.nearest(*index.vector(counts))
            known[key] = {"score": index.probability(index.vote(entries, cosines)), "evidence": [
                {"doc_id": int(index.example[e]), "cosine": float(c)} for e, c in zip(entries[:EVIDENCE], cosines)]}
        out.append(known[key])
    return out


def toxicity_of(text: Column, labelled: DataFrame, labels: DataFrame) -> Column:
    """Score from 0 to 1 of a text column, and the nearest labelled documents as evidence.

    A null text scores like an empty one.
    """
    model = labelled.sparkSession.sparkContext.broadcast(learn(labelled, labels))
    kind = pa.struct({"score": pa.float64(), "evidence": pa.list_(pa.struct({"doc_id": pa.int64(), "cosine": pa.float64()}))})

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, index = model.value
        terms, known = _Terms(vocabulary), {}
        for texts in batches:
            yield pa.array(_scores(texts, terms, index, known), kind)

    return F.arrow_udf(scored, "score double, evidence array<struct<doc_id: long, cosine: double>>")(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    return docs.where(toxicity_of(F.col("text"), docs, labels)["score"] < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", toxicity_of(F.col("text"), docs, read_table(spark, data_dir, "labels")).alias("toxicity"))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"),
                         F.col("toxicity.evidence").alias("evidence"))
