"""Repeated intervals of many short strings, by merging Burrows-Wheeler transforms.

Each shard of strings has its suffixes sorted once.  Merging needs no further
comparison of suffixes: every pass over the transforms refines the merged order
by one more leading character.  Rows that a pass leaves in one block share that
many characters.  A row alone in its block stays alone however far it grows, so
passes carry on with the others only, and after ``depth`` passes the blocks are
the repeated strings of that length.
"""

from __future__ import annotations

import numpy as np

_PACKED = 7


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the strings, each with an end mark, and the symbol before each suffix (0: an end mark)."""
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    text[np.cumsum([len(s) + 1 for s in strings]) - 1] = 0
    n, step = len(text), _PACKED
    padded = np.concatenate([text + np.uint16(1), np.zeros(_PACKED, np.uint16)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(_PACKED):
        key = (key << 9) | padded[i: n + i]
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0) + 1
        if rank[order[-1]] == n:
            return order, text[order - 1]
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:]
        key, step = rank * (n + 1) + after, step * 2


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the joined transforms whose first ``depth`` symbols occur in another row too, and their blocks."""
    symbol, before, base = np.concatenate(transforms), [], 0
    for t in transforms:
        # Row of the suffix that is one symbol longer: equal symbols keep their order.
        longer = np.empty(len(t), np.int32)
        longer[np.argsort(t, kind="stable")] = np.arange(base, base + len(t), dtype=np.int32)
        before.append(longer)
        base += len(t)
    before = np.concatenate(before)
    row, block = np.arange(base, dtype=np.int32), np.zeros(base, np.int32)
    for _ in range(depth):
        leading = symbol[row]
        order = np.argsort(leading, kind="stable")
        order = order[np.searchsorted(leading[order], 1):]  # no string goes on past its start
        leading, block, row = leading[order], block[order], before[row[order]]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (leading[1:] != leading[:-1]) | (block[1:] != block[:-1])
        several = ~(new[:-1] & new[1:])
        row, block = row[several], np.cumsum(new[:-1], dtype=np.int32)[several]
    return row, block


def repeated(strings: list[bytes], length: int, shard_bytes: int = 1 << 17) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, offset, block) of every substring of ``length`` bytes that occurs twice or more; equal ones share a block."""
    shards, size = [[]], 0
    for s in strings:
        if size > shard_bytes:
            shards.append([])
            size = 0
        shards[-1].append(s)
        size += len(s) + 1
    sorted_, transforms = zip(*map(transform, shards))
    row, block = merge(list(transforms), length)
    bases = np.cumsum([0] + [len(order) for order in sorted_])
    place = np.concatenate([order + base for order, base in zip(sorted_, bases)])[row]
    starts = np.cumsum([0] + [len(s) + 1 for s in strings])
    string = np.searchsorted(starts, place, "right") - 1
    return string, place - starts[string], block
