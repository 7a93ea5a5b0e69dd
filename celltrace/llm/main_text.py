"""Extract the main text of web pages with a conditional random field over their text blocks.

A page is cut into leaf blocks: runs of text without a block-level tag between
them.  Each block has features of its ancestors (tags and the words of their
class, id and role) and of its text (length, links, punctuation).  A linear-chain
model weighs them together with the labels of neighbouring blocks, and Viterbi's
algorithm finds the best labelling of the whole page.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from celltrace.llm.corpus import read_table
from celltrace.llm.training_pages import labelled_page

# Markup: comments, elements whose content is no text, declarations, tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|iframe|svg|select|button|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    text: str
    features: list[str]


@lru_cache(maxsize=10_000)
def _tag_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = {n for m in _NAMES.findall(attributes) for n in _NAME.findall(m.lower())}
    return ("in " + tag, *("named " + n for n in sorted(names)))


def _text_features(text: str, linked: int) -> Iterator[str]:
    yield f"length {min(10, len(text)).bit_length() if len(text) < 10 else min(10, len(text).bit_length())}"
    yield f"links {round(4 * linked / len(text))}"
    yield "sentence" if text[-1] in ".!?" else "no sentence end"
    if "©" in text:
        yield "copyright"


def leaf_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space made single, empty ones left out.

    Missing end tags are borne: an end tag closes everything inside its
    element, a paragraph or list item ends where the next begins, and end tags
    without a start are passed over.
    """
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts, linked, in_link = [], 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            above = dict.fromkeys(f for _, features in stack for f in features)
            own = next((t for t, _ in reversed(stack)), "none")
            blocks.append(Block(text, [*above, "tag " + own, *_text_features(text, min(linked, len(text)))]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at: m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = (not m[2]) if tag == "a" else in_link
            continue
        close_block()
        in_link = False
        if tag in EMPTY:
            continue
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            if stack and tag in ("p", "li", "tr", "td", "dd", "dt", "option") and stack[-1][0] == tag or stack and stack[-1][0] == "p":
                stack.pop()
            stack.append((tag, _tag_features(tag, m[4])))
    add(page[at:])
    close_block()
    return blocks


@dataclass
class ChainModel:
    """Weights for two labels: 0 around the article, 1 main text."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        known = self.weights
        return np.array([np.sum([known[f] for f in b.features if f in known] or [(0.0, 0.0)], axis=0) for b in blocks])

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels of the whole page."""
        if not blocks:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        scores = self.scores(blocks).tolist()
        (out, main), back = scores[0], []
        for a, b in scores[1:]:
            to_out, to_main = (out + s00, main + s10), (out + s01, main + s11)
            back.append((int(to_out[1] > to_out[0]), int(to_main[1] >= to_main[0])))
            out, main = max(to_out) + a, max(to_main) + b
        labels = [int(main >= out)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[int]]], passes: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Maximise the conditional likelihood of the labels by adaptive gradient steps, page by page."""
    names = sorted({f for blocks, _ in pages for b in blocks for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    w, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen_w, seen_steps = np.full_like(w, 1e-2), np.full_like(steps, 1e-2)
    data = [([np.array([number[f] for f in b.features]) for b in blocks], np.array(labels)) for blocks, labels in pages if blocks]
    rng = random.Random(0)
    for _ in range(passes):
        rng.shuffle(data)
        for features, labels in data:
            n = len(labels)
            local = np.array([w[f].sum(axis=0) for f in features])
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = local[0]
            for i in range(1, n):
                ahead[i] = local[i] + np.logaddexp(*(ahead[i - 1][:, None] + steps))
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp(*(steps + local[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            error = np.eye(2)[labels] - np.exp(ahead + behind - total)
            pairs = np.exp(ahead[:-1, :, None] + steps + (local + behind)[1:, None, :] - total)
            wrong = -pairs.sum(axis=0)
            np.add.at(wrong, (labels[:-1], labels[1:]), 1)
            touched = np.concatenate(features)
            g = np.zeros_like(w)
            np.add.at(g, touched, np.repeat(error, [len(f) for f in features], axis=0))
            g -= decay * w
            seen_w += g * g
            w += rate * g / np.sqrt(seen_w)
            seen_steps += wrong * wrong
            steps += rate * wrong / np.sqrt(seen_steps)
    return ChainModel({f: w[i] for f, i in number.items()}, steps)


def labelled_blocks(pieces: list[tuple[str, bool]]) -> tuple[list[Block], list[int]]:
    """A page's blocks with their labels; pieces are whole elements or tags without text."""
    marks = [leaf_blocks(piece) for piece, _ in pieces]
    labels = [int(main) for (_, main), blocks in zip(pieces, marks) for _ in blocks]
    blocks = leaf_blocks("<html><body>" + "".join(piece for piece, _ in pieces) + "</body></html>")
    return blocks, labels


@lru_cache(maxsize=1)
def default_model(pages: int = 500) -> ChainModel:
    rng = random.Random(1)
    return train([labelled_blocks(labelled_page(rng)) for _ in range(pages)])


def main_text(model: ChainModel, page: str | None) -> str:
    blocks = leaf_blocks(page)
    return " ".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def _extract(batches: Iterator[pa.RecordBatch], model: ChainModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(model, p) for p in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                          "n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """page_id, url, main text and its length for every page; empty for null or textless html."""
    model = model or default_model()
    return pages.select("page_id", "url", "html").mapInArrow(
        lambda b: _extract(b, model), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
