"""Repeated passages against a dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from celltrace.llm import interleaved_bwt, repeated_passages as rp


def brute_force(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            w = data[i:i + 100]
            if w in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(w)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), sum(g and not p for g, p in zip(gone, b"\0" + gone)), hashlib.sha256(kept).hexdigest()))
    return out


def test_blocks_are_the_repeated_substrings():
    rng = random.Random(3)
    strings = [bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(0, 60))) for _ in range(60)] + [b"a" * 50, b""]
    string, offset, block = interleaved_bwt.repeated(strings, 5, shard_bytes=300)
    got, expected = {}, {}
    for s, o, b in zip(string.tolist(), offset.tolist(), block.tolist()):
        got.setdefault(b, set()).add((s, o))
    for s, text in enumerate(strings):
        for o in range(len(text) - 4):
            expected.setdefault(text[o:o + 5], set()).add((s, o))
    assert sorted(map(sorted, got.values())) == sorted(sorted(e) for e in expected.values() if len(e) > 1)


def test_texts_travel_compressed():
    texts = [None, "", "é", "a passage that is repeated. " * 400]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, None, 4], "doc": [1, 2, 3, 4], "tie": [0] * 4, "text": texts})
    packed = next(rp._pack(iter([batch]))).to_pylist()
    assert [rp._unpacked(r["packed"], r["n_bytes"]) for r in packed] == [(t or "").encode() for t in texts]
    assert 10 * len(packed[3]["packed"]) < packed[3]["n_bytes"]


@pytest.mark.parametrize("crowd", [1, 2_000])
def test_documents_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(rp, "CROWD", crowd)
    monkeypatch.setattr(rp, "BYTES_AT_ONCE", 3000)
    monkeypatch.setattr(rp, "MERGE_BYTES", 2000)
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    common, texts = [text(n) for n in (99, 100, 130, 400)], [None, "", "a" * 99, "a" * 1000, "ab" * 400, "a" * 100]
    for _ in range(60):
        parts = [text(rng.randint(0, 200))]
        for _ in range(rng.randint(0, 3)):
            c = rng.choice(common)
            parts += [c[rng.randint(0, 20):], text(rng.randint(0, 90))]
        texts.append("".join(parts))
    texts += texts[10:20] + [text(9000)]
    rows = list(zip(rng.sample(range(500), len(texts)), texts))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int")
    got = sorted(tuple(r)[:5] for r in rp.remove_repeated(docs).collect())
    assert got == brute_force(rows)
    again = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None, common[3], 1)], docs.schema))
    assert rp.remove_repeated(again).count() == len(rows) + 6
    assert rp.remove_repeated(docs.limit(0)).collect() == []
