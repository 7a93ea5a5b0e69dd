"""Made-up labelled web pages that the main-text model learns from.

Each page is a list of (html, whether its text belongs to the article) pieces,
put together from common ways to lay out a site.  Words are random, so a model
can only learn from markup and the shape of the text.
"""

from __future__ import annotations

import random

ARTICLE = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">', '<div class="post entry">',
           '<div class="article-body">', '<section class="story">', '<div class="text">', '<div id="page"><div class="entry-content">']
BEFORE = ['<nav>', '<header>', '<header class="site-header">', '<div class="menu">', '<div id="navigation">', '<div class="breadcrumbs">',
          '<div class="cookie-notice">', '<div role="alert" class="notice">', '<div class="banner ad">', '<div class="header">',
          '<div class="topbar">', '<form class="search">']
INSIDE = ['<aside>', '<div class="ad">', '<div class="advert">', '<div class="sponsored">', '<div class="related">', '<div class="share social">',
          '<form>', '<form class="newsletter signup">', '<div class="promo">', '<nav class="toc">', '<div class="notice">']
AFTER = ['<footer>', '<aside class="sidebar">', '<div class="sidebar">', '<div id="comments">', '<section class="comments">', '<div class="comment-list">',
         '<ol class="commentlist">', '<div class="footer">', '<div class="ads">', '<div class="widget">', '<div class="related-posts">',
         '<form id="subscribe">', '<div class="copyright">', '<section id="reader-comments">', '<div class="discussion">', '<div class="disclaimer">']


def _closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(opening.split("<")[1:]))


def _sentence(rng: random.Random, words: int) -> str:
    out = ["".join(rng.choice("aeiounrstlm") for _ in range(rng.randint(2, 9))) for _ in range(words)]
    return " ".join(out).capitalize() + rng.choice([".", ".", ".", "!", ""])


def _paragraphs(rng: random.Random, least: int, most: int) -> list[str]:
    tags = ["p"] * 8 + ["h2", "li", "blockquote", "div", "pre", "td"]
    return [f"<{t}>{_sentence(rng, rng.choice([1, 3, 8, 20, 60, 120]))}</{t}>" for t in rng.choices(tags, k=rng.randint(least, most))]


def _links(rng: random.Random) -> list[str]:
    return [f'<li><a href="/x">{_sentence(rng, rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 8))]


def _around(rng: random.Random, opening: str) -> list[tuple[str, bool]]:
    inner = rng.choice([_links(rng), _paragraphs(rng, 1, 3), [_sentence(rng, rng.randint(2, 25))]])
    return [(opening, False), *((x, False) for x in inner), (_closing(opening), False)]


def labelled_page(rng: random.Random) -> list[tuple[str, bool]]:
    """One page; most parts are optional, and some stand inside the article."""
    opening = rng.choice(ARTICLE)
    page = [piece for o in rng.sample(BEFORE, rng.randint(0, 3)) for piece in _around(rng, o)]
    page += [(opening, False), (f"<h1>{_sentence(rng, rng.randint(2, 12))}</h1>", True)]
    for _ in range(rng.randint(1, 3)):
        page += [(x, True) for x in _paragraphs(rng, 1, 7)]
        if rng.random() < 0.4:
            page += _around(rng, rng.choice(INSIDE + AFTER[1:7]))
    page.append((_closing(opening), False))
    return page + [piece for o in rng.sample(AFTER, rng.randint(0, 4)) for piece in _around(rng, o)]
