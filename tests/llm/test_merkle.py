"""Roots and proofs equal a plain computation in one process."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from celltrace.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of a tree and each leaf's siblings, all of them in a row."""
    at, met = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, p in enumerate(at):
            met[i] += [n for j, n in enumerate(nodes[p // 8 * 8: p // 8 * 8 + 8]) if j != p % 8]
            at[i] = p // 8
        nodes = [h(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], met


def expected(docs: list[tuple]) -> dict:
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        rows = sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0] is not None, d[0] or 0, leaf_of(*d)))
        trees[lang] = rows, *climb([leaf_of(*d) for d in rows])
    root, above = climb([trees[lang][1] for lang in langs])
    return {(d[0], leaf_of(*d)): (top, root, h(*met, *above[i]))
            for i, lang in enumerate(langs) for rows, top, all_met in [trees[lang]] for d, met in zip(rows, all_met)}


# Made-up rows: one group of four levels, a lone row, a null group, a null id, a repeated id, clashing column names.
DOCS = ([(i, f"s{i % 3}", "en", i, f"text {i} É") for i in range(600)] + [(i, None, "de", None, None) for i in range(1000, 1009)]
        + [(5000, "s", "zz", 1, "alone"), (6000, "s", None, 1, ""), (6001, "s", "", 1, "a:b"), (None, "s", "en", 1, "no id"), (3, "s", "en", 1, "again")])
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("n", [1, 8, 9, len(DOCS)])
def test_against_one_process(spark, n):
    docs = spark.createDataFrame(DOCS[-n:], SCHEMA)
    got = merkle.manifest(docs).select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")),
                                       merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    want = expected(DOCS[-n:])
    assert len(got) == n
    assert {(r[0], r[1]): tuple(r[2:5]) for r in got} == want
    assert all(r[5] == r[3] for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS[:70]], SCHEMA + ", root string, place int")
    rows = docs.withColumn("leaf", merkle.digest("doc_id", "text")).withColumn("now", merkle.digest("doc_id", F.replace("text", F.lit("text 4"), F.lit("text 5"))))
    got = merkle.with_proofs(rows).withColumn("same", merkle.folded(F.col("now"), F.col("proof")) == F.col("root")).collect()
    assert {r["doc_id"] for r in got if not r["same"]} == {4, *range(40, 50)}
    assert got[0]["place"] == 1 and got[0]["root"] != "x"


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
