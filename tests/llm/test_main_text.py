"""Main text: accuracy on unseen made-up pages, exact text of the crawled ones, broken markup."""

from __future__ import annotations

import html
import itertools
import random
import re

import numpy as np

from celltrace.llm import main_text as mt
from celltrace.llm.training_pages import labelled_page
from tests.conftest import data_dir


def test_unseen_pages_are_labelled_well():
    rng, right, total = random.Random(99), 0, 0
    for _ in range(150):
        blocks, labels = mt.labelled_blocks(labelled_page(rng))
        assert len(blocks) == len(labels)
        got = mt.default_model().decode(blocks)
        right, total = right + sum(a == b for a, b in zip(got, labels)), total + len(labels)
    assert right > 0.97 * total


def test_viterbi_equals_the_best_of_all_labellings():
    rng = np.random.default_rng(0)
    for _ in range(50):
        names = [f"f{i}" for i in range(6)]
        model = mt.ChainModel({n: rng.normal(size=2) for n in names}, rng.normal(size=(2, 2)))
        blocks = [mt.Block("x", [n]) for n in names]
        scores = model.scores(blocks)
        best = max(itertools.product((0, 1), repeat=6), key=lambda y: sum(scores[i][v] for i, v in enumerate(y))
                   + sum(model.steps[a][b] for a, b in zip(y, y[1:])))
        assert model.decode(blocks) == list(best)


def test_crawled_pages_give_their_article(spark):
    d = data_dir("sf0.01")
    source = {r["page_id"]: r["html"] for r in spark.read.parquet(d + "/pages.parquet").collect()}
    for r in mt.page_texts(spark, d).collect():
        article = re.search("<article>(.*)</article>", source[r["page_id"]], re.S)[1]
        blocks = re.split(r"</?(?:h1|p|br)>", article)
        assert r["text"] == " ".join(" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks if b.strip(" <b>/"))
        assert r["n_chars"] == len(r["text"])


def test_broken_markup_and_odd_rows(spark):
    page = ('<body><div class=menu><a href="a>b">Home</a></div><article><h1>A &lt;b&gt; c</h1><p>One<b>two</b> three<br>four\n\n five<p>Six &amp; seven'
            '<div class="comments"><p>I disagree with all of this.</p></div></div></i></article><script>x = "</p>"</script><!-- no --><footer>&copy; us')
    rows = [(1, None, page, 0), (2, "u", None, 0), (3, "u", "", 0), (3, "u", "<", 0), (None, "u", "<!-- open", 0), (5, "u", '<p class="' + "x" * 100_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r["page_id"]: r["text"] for r in mt.extract_main_text(pages).collect()}
    assert got[1] == "A <b> c Onetwo three four five Six & seven"
    assert got[2] == "" and len(got) == 5
    assert mt.extract_main_text(pages.limit(0)).collect() == []
