"""Similar texts against brute force over all pairs, on made-up texts with many near copies."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from celltrace.llm import similar_texts as st


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    linked = [set() for _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                if sets[i] != sets[j]:
                    linked[i].add(frozenset(sets[j]))
                    linked[j].add(frozenset(sets[i]))
                group = [b if g == a else g for g in group]
    return sorted(((d, len(sets[i]), len(linked[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
                   for i, (d, _) in enumerate(rows)))


def made_up_texts(rng: random.Random) -> list[str | None]:
    out = [None, "", " \n", "one", "ONE", "one two", "one  two", "Ä b c", "ä b c", "a b c", "A B\tC"]
    for size in (5, 12, 21, 22, 40, 90, 400):
        for _ in range(3):
            base = [str(rng.randrange(5000)) for _ in range(size)]
            out.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, size // 40, size // 25):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = str(rng.randrange(5000))
                out.append(" ".join(copy[: size - rng.randrange(2)]))
    return out


@pytest.mark.parametrize("few, width, percent", [(1, 3, 90), (16, 3, 90), (1, 5, 80), (16, 5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, few, width, percent):
    monkeypatch.setattr(st, "BLOCK", 3)
    monkeypatch.setattr(st, "FEW", few)
    monkeypatch.setattr(st, "PART_SHINGLES", 5000 * few)
    rng = random.Random(5)
    texts = made_up_texts(rng)
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, set_id string")
    got = sorted((r["doc_id"], r["n_shingles"], r["n_links"], r["component_id"]) for r in st.group_similar(docs, width, percent).collect())
    assert got == brute_force(rows, width, percent)


def test_similar_sets_share_a_cell_and_sketches_bound_their_distance():
    rng = np.random.default_rng(2)
    for n in (9, 10, 19, 20, 57, 300, 2000):
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        for _ in range(20):
            b = np.setdiff1d(a, rng.choice(a, rng.integers(0, n // 10 + 1), replace=False))
            extra = rng.integers(0, (10 * len(np.intersect1d(a, b)) - 9 * len(a)) // 9 + 1)
            b = np.union1d(b, rng.integers(0, 1 << 63, extra).astype(np.uint64))
            if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b)):
                assert set(st.cell_keys(a)) & set(st.cell_keys(b))
            bits = [np.unpackbits(np.frombuffer(st.bit_sketch(x), np.uint8)) for x in (a, b)]
            assert (bits[0] != bits[1]).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_similar_sets_share_a_cell_at_every_threshold(percent):
    like, rng = st.Likeness(5, percent), np.random.default_rng(3)
    for n in (1, 2, 5, 9, 10, 33, 100, 700):
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        for _ in range(60):
            gone = rng.integers(0, n * (100 - percent) // 100 + 1)
            b = rng.choice(a, n - gone, replace=False)
            extra = rng.integers(0, (100 * len(b) - percent * n) // percent + 1)
            b = np.union1d(b, rng.integers(0, 1 << 63, extra).astype(np.uint64))
            assert 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
            assert set(st.cell_keys(a, like)) & set(st.cell_keys(b, like))


def test_one_of_each_group_stays(spark):
    long = " ".join(map(str, range(100)))
    rows = [(3, long, None), (1, long + " x", "s"), (1, long + " x", "s"), (2, "other words here", "s"), (7, "", "s"), (8, None, "s"), (None, long, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = st.first_of_each_group(docs)
    assert out.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in out.collect()) == [-1, 1, 2, 7, 8]
    assert st.first_of_each_group(docs.limit(0)).collect() == []


def test_different_texts_under_one_id_or_none(spark):
    """Each near copy is found although its id, or no id, also stands at other texts."""
    texts = [" ".join(str(1000 * k + i) for i in range(100)) for k in range(12)]
    rows = [(i, t + " end") for i, t in enumerate(texts, 10)] + [(None if k % 2 else 5, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(k, texts[k]) for k in (1, 3)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in st.group_similar(docs).where("doc_id >= 10").collect()}
    assert got == {10 + k: 5 if k % 2 == 0 else k if k in (1, 3) else 10 + k for k in range(12)}
    assert st.group_similar(docs).where("n_links = 0").count() == 0
    kept = sorted((r["doc_id"], r["text"]) for r in st.first_of_each_group(docs).where("doc_id IS NOT NULL").collect())
    assert kept == sorted([(5, texts[k]) for k in range(0, 12, 2)] + [(k, texts[k]) for k in (1, 3)] + [(10 + k, texts[k] + " end") for k in (5, 7, 9, 11)])


def test_every_link_of_a_large_group_counts(spark):
    words = [str(i) for i in range(300)]
    docs = spark.createDataFrame([(k, " ".join(words[:k] + ["x"] + words[k + 1:])) for k in range(100)], "doc_id long, text string")
    assert {(r["n_links"], r["component_id"]) for r in st.group_similar(docs).collect()} == {(99, 0)}
