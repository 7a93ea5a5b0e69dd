"""Benchmark passages: planted with edits, and compared with alignment at every place."""

from __future__ import annotations

import random

from celltrace.llm import benchmark_leaks as bl


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", "yz", text[i] + "q"]) + text[i + rng.randint(0, 1):]
    return text


def brute_force(item: str, text: str) -> bool:
    """Whether any window of the item aligns with any part of the text within the budget."""
    length = min(bl.WINDOW, len(item))
    for s in range(len(item) - length + 1):
        row = [0] * (len(text) + 1)
        for c in item[s:s + length]:
            new = [row[0] + 1]
            for j, t in enumerate(text):
                new.append(min(row[j] + (c != t), row[j + 1] + 1, new[j] + 1))
            row = new
        if min(row) <= length // bl.CHARS_PER_EDIT:
            return True
    return False


def test_same_answer_as_alignment_everywhere():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(2, 6))) for _ in range(40)]
    seen = {True: 0, False: 0}
    for _ in range(150):
        item = bl.plain(" ".join(rng.choices(words, k=rng.randint(8, 16))))
        part = item[rng.randrange(8):] if rng.random() < 0.5 else item
        text = bl.plain(" ".join(rng.choices(words, k=6)) + " " + edited(rng, part, rng.randint(0, 7)) + " " + " ".join(rng.choices(words, k=6)))
        want = brute_force(item, text)
        seen[want] += 1
        assert bool(list(bl.find_passages(bl.PassageIndex([(1, item)]), ["other", text]))) == want, (item, text)
    assert min(seen.values()) > 20


def test_documents_with_passages(spark, monkeypatch):
    monkeypatch.setattr(bl, "CHARS_AT_ONCE", 500)
    rng = random.Random(6)
    items = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(20)) for _ in range(4)]
    filler = " ".join("".join(rng.choice("klmnop") for _ in range(5)) for _ in range(400))
    rows = [(1, filler + "\n" + items[0].upper().replace(" ", " \n") + filler), (2, filler), (3, None), (4, ""), (5, items[1][:70] + filler),
            (5, items[1][:70] + filler), (None, items[2]), (6, items[3][:40])]
    rows += [(7, filler + " Two\nwords!"), (8, "two words!x")]
    docs = spark.createDataFrame([(d, t, 0, 1) for d, t in rows], "doc_id long, text string, item_id int, `a-b my col` int")
    bench = spark.createDataFrame(list(enumerate(items)) + [(9, None), (None, "x"), (8, "short"), (0, items[0]), (None, "two words!")], "item_id long, text string")
    for blocks in (10**6, 150):
        monkeypatch.setattr(bl.passage_blocks, "__defaults__", (blocks,))
        got = sorted(((r["doc_id"] or 0, r["item_id"]) for r in bl.find_leaks(docs, bench).collect()))
        assert got == [(0, 2), (1, 0), (5, 1), (5, 1), (7, None)]
    clean = bl.without_leaks(docs, bench)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4, 6, 8]
    assert bl.find_leaks(docs.limit(0), bench.limit(0)).collect() == []
