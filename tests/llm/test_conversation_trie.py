"""The prefix tree equals one built from nested dictionaries."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from celltrace.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(turns: list[tuple], named: list[int] = ()) -> list[tuple]:
    whole = {c: [] for c in [*named, *(t[0] for t in turns)] if c is not None}
    for c, _, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if c is not None:
            whole[c].append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members.setdefault(tuple(whole[c][:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {k: [] for k in members}
    for k in members:
        if k:
            children[k[:-1]].append(k)
    totals = {}
    for k in sorted(members, key=len, reverse=True):
        own = (len(members[k]) - 1) * len(k[-1][1].encode()) if k else 0
        totals[k] = (sum(totals[c][0] for c in children[k]) or 1, own + sum(totals[c][1] for c in children[k]))
    return [(m[0], len(k), members[k[:-1]][0] if k else None, len(m), len(children[k]), *totals[k],
             sha256(",".join(str(c) for c in m if len(whole[c]) == len(k)).encode()).hexdigest()) for k, m in members.items()]


def made_up(seed: int, most: int) -> list[tuple]:
    """Made-up chats with few different turns, so that many beginnings are shared."""
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "née", "x" * 9])) for c in range(120) for t in range(rng.randrange(most))]


# Made-up rows: nulls in every column, repeated rows, equal turns, copies of a chat, ids that sort differently as text.
ODD = [(9, 0, "user", "a"), (10, 0, "user", "a"), (100, 0, "user", "a"), (9, None, None, None), (10, None, "", ""), (None, 1, "user", "lost"),
       (7, 1, "user", "b"), (7, 1, "user", "b"), (7, 1, "system", "z"), (-3, 5, None, "é"), (-3, 6, "user", None)]


@pytest.mark.parametrize("turns,named,part,tree_turns", [
    (ODD, [7, 55, 56], 4096, 500_000), (ODD, [], 2, 1), (made_up(1, 7), [500], 4096, 20), (made_up(2, 12), [], 3, 15), (made_up(3, 9), [3, 900], 4, 500_000)])
def test_equals_nested_dictionaries(spark, turns, named, part, tree_turns):
    ids = spark.createDataFrame([(c,) for c in named], "conv_id long")
    got = conversation_trie(spark.createDataFrame(turns, SCHEMA), ids, part, tree_turns).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(turns, named), key=repr)


def test_many_copies_are_one_path(spark, monkeypatch):
    monkeypatch.setattr("celltrace.llm.conversation_trie.IDS_AT_ONCE", 7)
    turns = [(c, t, "user", f"turn {t}") for c in range(100) for t in range(3)] + [(200, 0, "user", "turn 0")]
    got = conversation_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(turns), key=repr) and len(got) == 4


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
