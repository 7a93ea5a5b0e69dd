"""Quality rules: statistics against plain Python, verdicts on made-up good and junk text."""

from __future__ import annotations

import random
import re

from celltrace.llm import quality_rules
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a b c d e a b c d e", "a a a a a a a", "x\n x\nx\n\n\nx\r\nx\r", "é ü  ß # <b> | $$\x0b&", "a\x1cb c"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    got = quality_rules.judge(docs, labels).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert tuple(r)[1:6] == statistics(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge(docs.limit(0), labels.limit(0)).collect() == []


def test_junk_goes_and_good_documents_stay(spark):
    d = data_dir("sf0.01")
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(d + "/labels.parquet").collect()}
    kept = {0: [], 1: []}
    for r in quality_rules.document_quality(spark, d).collect():
        if r["doc_id"] in quality and not r["base_failed"]:
            kept[quality[r["doc_id"]]].append(r["kept"])
    assert sum(kept[1]) > 0.99 * len(kept[1])
    assert sum(kept[0]) < 0.2 * len(kept[0])
