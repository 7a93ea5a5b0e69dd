"""Probability of words summed over all their segmentations into the pieces of a vocabulary.

Every way to write a word as pieces is a path through its lattice: one node
between any two characters, one arc for each piece that fits.  The forward
recursion adds up the paths in log space, so no segmentation is singled out.  A
batch of words shares each step of the recursion.

A word starts with the mark that the vocabulary puts at word beginnings.  A
character without a piece of its own costs its UTF-8 bytes' pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import sentencepiece

START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22
# More than the characters of any piece.
_LENGTHS = 64
# Characters of one batch; a longer word is taken part by part.
BATCH_CHARS = 1 << 18


@dataclass(frozen=True)
class Pieces:
    """A vocabulary's pieces in the order of their scores, and the place of the piece of each byte."""

    texts: tuple[str, ...]
    byte_at: tuple[int, ...]


def read_pieces(name: str, folder: str | None = None) -> Pieces:
    """The pieces of a sentencepiece file that a word can hold; ``folder`` defaults to what TOKENIZER_DIR names.

    Pieces with white space inside and control pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = sorted((i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))),
                 key=lambda i: (-model.get_score(i), i))
    texts = [model.id_to_piece(i) for i in ids if model.is_byte(i) or START not in model.id_to_piece(i)[1:]]
    places = {t: i for i, t in enumerate(texts)}
    return Pieces(tuple(texts), tuple(places[f"<0x{b:02X}>"] for b in range(256)))


def _mixed(h: np.ndarray, c: np.ndarray) -> np.ndarray:
    h = (h + c + np.uint64(1)) * _FACTOR
    return h ^ (h >> np.uint64(29))


def _chars(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class Lattices:
    """Segmentations of words into ``pieces``."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        known: dict[int, int] = {}
        bytes_ = set(pieces.byte_at)
        for i, text in enumerate(pieces.texts):
            if i in bytes_:
                continue
            h = np.zeros(1, np.uint64)
            chars = _chars([text])
            for j in range(len(chars)):
                h = _mixed(h, chars[j: j + 1])
                if j + 1 < len(chars):
                    known.setdefault(int(h[0]), -1)
            known[int(h[0])] = i
        #: Hashes of all pieces and their beginnings, and which piece each is (-1: only a beginning).
        self.begun = np.array(sorted(known), np.uint64)
        self.piece = np.array([known[h] for h in self.begun.tolist()], np.int64)
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[self.begun >> np.uint64(64 - _TABLE_BITS)] = True

    def arcs(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, length, piece) of every piece in ``chars``."""
        at, h, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        length = 0
        while len(at):
            h = _mixed(h, chars[at + length])
            length += 1
            near = np.flatnonzero(self.maybe[h >> np.uint64(64 - _TABLE_BITS)])
            at, h = at[near], h[near]
            k = np.minimum(np.searchsorted(self.begun, h), len(self.begun) - 1)
            real = self.begun[k] == h
            at, h, piece = at[real], h[real], self.piece[k[real]]
            whole = piece >= 0
            found.append((at[whole], np.full(int(whole.sum()), length), piece[whole]))
            on = at + length < len(chars)
            at, h = at[on], h[on]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


@lru_cache(maxsize=1)
def lattices_of(pieces: Pieces) -> Lattices:
    """The lattices of a vocabulary, built once per Python worker."""
    return Lattices(pieces)


@dataclass
class WordBatch:
    """The lattices of a batch of words, ready for any piece probabilities."""

    first: np.ndarray
    size: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    #: Characters written as bytes: their arc, and the piece of each of their bytes.
    spelled: np.ndarray
    spelled_piece: np.ndarray

    @classmethod
    def of(cls, marked: Sequence[str], lattices: Lattices) -> WordBatch:
        """The batch of words that have their start mark already."""
        size = np.array([len(w) for w in marked], np.int64)
        # A zero after each word ends every piece there, and is the word's last node.
        chars = _chars([w + "\0" for w in marked])
        first = np.cumsum(size + 1) - size - 1
        place, length, piece = lattices.arcs(chars)
        single = np.zeros(len(chars), bool)
        single[place[length == 1]] = True
        single[first + size] = True
        lone = np.flatnonzero(~single)
        spelled, spelled_piece = [], []
        for i, c in enumerate(chars[lone].tolist()):
            for b in chr(c).encode("utf-8", "surrogatepass"):
                spelled.append(len(place) + i)
                spelled_piece.append(lattices.pieces.byte_at[b])
        start = np.concatenate([place, lone])
        return cls(first, size, start, np.concatenate([place + length, lone + 1]), np.concatenate([piece, np.full(len(lone), -1)]),
                   np.array(spelled, np.int64), np.array(spelled_piece, np.int64))

    def weights(self, logp: np.ndarray) -> np.ndarray:
        """Log probability of each arc."""
        weights = np.where(self.piece >= 0, logp[self.piece], 0.0)
        np.add.at(weights, self.spelled, logp[self.spelled_piece])
        return weights

    def _sums(self, weights: np.ndarray, source: np.ndarray, target: np.ndarray, begin: np.ndarray,
              known: np.ndarray | None = None) -> np.ndarray:
        """Log of the summed weight of all paths from each word's ``begin`` to every node.

        ``known`` gives the sums of a single word's first nodes where they are known already.

        Arcs are taken by their distance from ``begin``, then by length: no node
        is the target of two arcs of one length, so each such group is one step.
        """
        total = np.full(int((self.size + 1).sum()), -np.inf)
        total[begin] = 0.0
        if known is not None:
            total[: len(known)] = known
            new = target >= len(known)
            source, target, weights = source[new], target[new], weights[new]
        step = np.abs(target - np.repeat(begin, self.size + 1)[target])
        group = step * _LENGTHS + np.abs(target - source)
        order = np.argsort(group.astype(np.uint16) if group.max(initial=0) < 1 << 16 else group, kind="stable")
        source, target, weights, group = source[order], target[order], weights[order], group[order]
        bounds = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(group)]
        for lo, hi in zip(bounds, bounds[1:]):
            node = target[lo:hi]
            total[node] = np.logaddexp(total[node], total[source[lo:hi]] + weights[lo:hi])
        return total

    def sums(self, logp: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """Natural log of the probability of every beginning of each word, over all segmentations."""
        return self._sums(self.weights(logp), self.start, self.end, self.first, known)

    def expected(self, logp: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        weights, last = self.weights(logp), self.first + self.size
        forward = self._sums(weights, self.start, self.end, self.first)
        backward = self._sums(weights, self.end, self.start, last)
        node_word = np.repeat(np.arange(len(self.size)), self.size + 1)
        word = node_word[self.start]
        used = np.exp(forward[self.start] + weights + backward[self.end] - forward[last][word])
        whole = self.piece >= 0
        return (np.bincount(self.piece[whole], used[whole], len(logp))
                + np.bincount(self.spelled_piece, used[self.spelled], len(logp)))


def batches(words: Sequence[str]) -> Iterator[slice]:
    """Neighbouring words together, as long as they have no more than ``BATCH_CHARS`` characters."""
    start, chars = 0, 0
    for i, w in enumerate(words):
        if chars and chars + len(w) > BATCH_CHARS:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(w) + 1
    if chars:
        yield slice(start, len(words))


def log_probabilities(words: Sequence[str], lattices: Lattices, logp: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability, summed over all its segmentations."""
    out = []
    for part in batches(words):
        marked = [START + w for w in words[part]]
        if len(marked[0]) <= BATCH_CHARS:
            batch = WordBatch.of(marked, lattices)
            out.append(batch.sums(logp)[batch.first + batch.size])
            continue
        # A word too long for one batch: each part goes on from the last sums of the one before.
        sums, at = np.zeros(1), 0
        while at < len(marked[0]):
            text = marked[0][at + 1 - len(sums): at + BATCH_CHARS]
            sums = WordBatch.of([text], lattices).sums(logp, sums)[-_LENGTHS:]
            at += BATCH_CHARS
        out.append(sums[-1:])
    return np.concatenate([*out, np.zeros(0)])


def expected_pieces(words: Sequence[str], lattices: Lattices, logp: np.ndarray) -> np.ndarray:
    """How often each piece is used in the words, over all segmentations by their probability.

    Words too long for one batch are cut there, which only rules out pieces across the cut.
    """
    marked = [w[at: at + BATCH_CHARS] for w in (START + w for w in words) for at in range(0, len(w), BATCH_CHARS)]
    used = np.zeros(len(logp))
    for part in batches(marked):
        used += WordBatch.of(marked[part], lattices).expected(logp)
    return used
