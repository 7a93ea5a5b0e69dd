"""Source mixing: targets against a step-by-step resharing, knapsack against all subsets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from celltrace.llm import mixing


def reshare(sizes: list[int]) -> list[float]:
    """Give out the total by weight; what is above three times a source's size is given out again."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left > 1e-9 and open_:
        w = sum(weights[i] for i in open_)
        share, left = left, 0.0
        for i in sorted(open_):
            targets[i] += share * weights[i] / w
            if targets[i] > 3 * sizes[i]:
                left += targets[i] - 3 * sizes[i]
                targets[i] = 3.0 * sizes[i]
                open_.discard(i)
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 1, 1, 1], [0, 5, 9000, 3, 3, 70], [7], [0, 0]])
def test_targets_equal_stepwise_resharing(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    df = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    assert [got[n] for n in names] == pytest.approx(reshare(sizes))


def test_budget_is_filled_as_well_as_any_subset():
    rng = random.Random(3)
    for _ in range(60):
        sizes = np.array(sorted(rng.sample(range(3, 40), 4)))
        counts = np.array([rng.randint(1, 3) for _ in sizes])
        budget = rng.randint(0, int((sizes * counts).sum()))
        best = max(s for s in (sum(int(a) * b for a, b in zip(sizes, pick))
                               for pick in itertools.product(*(range(c + 1) for c in counts))) if s <= budget)
        taken = mixing.fill_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        # The proportional start may rule out the very best subset, by less than one small document.
        assert best - int((taken * sizes).sum()) <= sizes[0]


def test_mix_of_odd_rows(spark, tmp_path):
    rows = [(i, "word " * (i % 17), "big") for i in range(600)] + [(1000 + i, "a b c", None) for i in range(50)]
    rows += [(None, None, "x"), (7, "", "x"), (7, "one two", "x"), (7, "one two", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_source = {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        s = by_source.setdefault(r["source"], [r["target"], 0, r["source_size"]])
        s[1] += r["taken"]
    for target, taken, _ in by_source.values():
        assert abs(taken - target) <= 3
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_documents(spark, str(tmp_path)).collect()))


def test_mixed_corpus_repeats_rows_and_keeps_columns(spark):
    df = spark.createDataFrame([(1, "a b", "s", 5), (2, "c d e", "s", 6), (3, "f " * 100, "t", 7)],
                               "doc_id long, text string, source string, target int")
    out = mixing.mixed_corpus(df)
    assert out.columns == df.columns
    assert sum(r["doc_id"] == 1 for r in out.collect()) == 3
    assert mixing.mixed_corpus(df.limit(0)).count() == 0
