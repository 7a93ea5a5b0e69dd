"""Toxicity: neighbours against brute force, accuracy on held-out labels, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd

from celltrace.llm import toxicity
from tests.conftest import data_dir


def test_nearest_entries_equal_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    rng = random.Random(8)
    idf = np.array([rng.uniform(0.5, 5) for _ in range(40)] + [1.0])
    rows = []
    for i in range(700):
        terms = sorted(rng.sample(range(40), rng.randint(0, 6)))
        rows.append((i, int(bool(terms) and terms[0] < 8), terms, [rng.randint(1, 3) for _ in terms]))
    index = toxicity.build_index(idf, pd.DataFrame(rows, columns=["doc_id", "toxic", "terms", "times"]))
    assert index.count.sum() == 700 and len(index.blocks) > 3
    dense = np.zeros((len(index.vectors), 41))
    for i, (t, w) in enumerate(index.vectors):
        dense[i, t] = w
    for _ in range(100):
        terms, weights = index.vector(Counter(rng.choices(range(40), k=rng.randint(0, 8))))
        query = np.zeros(41)
        query[terms] = weights
        exact = np.sort(dense @ query)[::-1]
        entries, cosines = index.nearest(terms, weights)
        assert np.allclose(cosines, exact[: len(cosines)], atol=1e-5)
        assert np.allclose(dense[entries] @ query, cosines, atol=1e-5)
        assert index.count[entries].sum() >= toxicity.NEIGHBOURS


def test_held_out_accuracy(spark):
    d = data_dir("sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(d + "/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, d).collect() if r["held_out"] and r["doc_id"] in labels]
    hit = sum(r["predicted"] and labels[r["doc_id"]] for r in rows)
    print(hit, sum(r["predicted"] for r in rows), sum(labels[r["doc_id"]] for r in rows), len(rows))
    assert hit > 0.85 * sum(r["predicted"] for r in rows)
    assert hit > 0.85 * sum(labels[r["doc_id"]] for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up insults and small talk.
    rows = [(i, "you rotten scoundrel " + str(i) if i % 3 == 0 else "a fine day " + str(i), "x") for i in range(90)]
    rows += [(None, None, None), (3, "", "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `my _toxicity` string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)] + [(None, 1), (5, None), (999, 1)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(t or "" for _, t, _ in rows if "rotten" not in (t or ""))
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0
