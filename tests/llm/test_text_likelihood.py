"""Text scores equal a plain model that writes out every segmentation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltrace.llm import piece_lattice as pl
from celltrace.llm import text_likelihood as tl
from tests.conftest import data_dir

PIECES = pl.read_pieces("piece_bpe_32k.model")


def by_hand(word: str, p: dict[str, float], letters: set[str]) -> float:
    """Probability of a marked word, by recursion over its first piece."""
    if not word:
        return 1.0
    total = sum(p[word[:n]] * by_hand(word[n:], p, letters) for n in range(1, len(word) + 1) if word[:n] in p)
    if word[0] not in letters:
        total += math.prod(p[f"<0x{b:02X}>"] for b in word[0].encode()) * by_hand(word[1:], p, letters)
    return total


def test_all_segmentations_count():
    logp = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES.texts))))
    p = dict(zip(PIECES.texts, np.exp(logp)))
    words = ["there", "a", "naïve,", "\U0001f9ff\U0001f9ffx", "z\0z", "interestingly", "▁▁"]
    got = pl.log_probabilities(words, pl.Lattices(PIECES), logp)
    assert np.allclose(got, [math.log(by_hand("▁" + w, p, {t for t in p if len(t) == 1})) for w in words])


def test_long_words_go_on_from_part_to_part(monkeypatch):
    logp = np.log(np.random.default_rng(2).dirichlet(np.ones(len(PIECES.texts))))
    words = ["the", "interesting" * 40 + "é☃" * 9, "on"]
    whole = pl.log_probabilities(words, pl.Lattices(PIECES), logp)
    monkeypatch.setattr(pl, "BATCH_CHARS", 100)
    assert np.allclose(pl.log_probabilities(words, pl.Lattices(PIECES), logp), whole)


def test_fitting_raises_the_likelihood(spark):
    words = ["there", "then", "other", "others", "thereafter", "rather"] * 3
    table = spark.createDataFrame([(w.encode(),) for w in words], "word binary")
    levels = [pl.log_probabilities(words, pl.Lattices(PIECES), tl.fit_pieces(table, PIECES, n)).sum() for n in (0, 1, 2, 4)]
    assert levels == sorted(levels) and levels[0] < levels[-1]


@pytest.mark.parametrize("most_common", [0, 4, 1000])
def test_scores_equal_plain_counting(spark, most_common):
    # Made-up texts with upper case, odd white space, repeated rows and missing values.
    rows = [(0, "The cat  sat\non THE mat", False, 1), (1, None, False, 1), (2, "", True, 1), (3, "a cat Émile\x0b\x1c", True, 1),
            (3, "a cat", False, 1), (3, "a cat", False, 1), (None, "mat " * 3000, False, 1), (5, "x" * 5000, True, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, skip boolean, score int")
    got = tl.score_texts(docs, F.col("skip"), PIECES, passes=1, most_common=most_common).collect()
    known = Counter(w for _, t, skip, _ in rows if not skip for w in tl.words_of((t or "").encode()))
    n, ends = sum(known.values()), sum(not skip for _, _, skip, _ in rows)
    once, twice = (sum(c == k for c in known.values()) for k in (1, 2))
    d = min(0.9, max(0.1, once / (once + 2 * twice)))
    logp = tl.fit_pieces(spark.createDataFrame([(w,) for w in known], "word binary"), PIECES, 1)
    lattices, want = pl.Lattices(PIECES), []
    for doc_id, text, skip, _ in rows:
        words = tl.words_of((text or "").encode())
        spelled = dict(zip(words, pl.log_probabilities([w.decode() for w in words], lattices, logp)))
        base = sum(math.log10((c + 0.5) / (n + ends + 0.5 * (len(known) + 2))) for c in [*(known[w] for w in words), ends])
        score = math.log10((ends + 1 - d) / (n + ends + 1))
        for w in words:
            seen, new = max(known[w] - d, 0) / (n + ends + 1), d * (len(known) + 1) / (n + ends + 1)
            score += math.log10(seen + new * math.exp(spelled[w])) if seen else math.log10(new) + spelled[w] / math.log(10)
        want.append((doc_id, skip, len(words) + 1, sum(known[w] > 0 for w in words) + 1, n + ends, base, score))
    order = lambda r: (repr(r[0]), r[2], r[1])
    for g, w in zip(sorted(map(tuple, got), key=order), sorted(want, key=order), strict=True):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:], rel=1e-9)


def test_no_rows_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert tl.score_texts(docs.limit(0), F.lit(False), PIECES).collect() == []
    r = tl.score_texts(docs, F.lit(True), PIECES).first()
    assert (r["n_known"], r["train_tokens"], r["base_score"]) == (0, 0, 0.0) and -60 < r["score"] < 0


def test_held_out_text_is_likelier_than_its_letters_shuffled(spark):
    """Learned from the corpus, the model tells its words from the same letters in another order."""
    rng = np.random.default_rng(3)
    texts = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("length(text) > 200").select("doc_id", "text").collect()
    rows = []
    for i, (doc_id, text) in enumerate(texts):
        rows.append((i, text, doc_id % 5 == 0))
        if doc_id % 5 == 0:
            rows.append((i + 1_000_000, " ".join("".join(rng.permutation(list(w))) for w in text.split()), True))
    scores = {r["doc_id"]: r["score"] for r in tl.score_texts(spark.createDataFrame(rows, "doc_id long, text string, skip boolean"),
                                                              F.col("skip"), PIECES).where("held_out").collect()}
    better = [scores[i] > scores[i + 1_000_000] for i in scores if i < 1_000_000]
    assert len(better) > 50 and np.mean(better) > 0.98
