"""The page model: its decoder against all label sequences, and pages whose names it never saw.

All pages are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import pytest

from orderlane.llm.html_blocks import Block, blocks
from orderlane.llm.main_text import ChainModel, main_text, train_on

RNG = random.Random(8)


def sentence(words):
    return " ".join(RNG.choice(("river", "stone", "walks", "under", "the", "old", "bridge", "and")) for _ in range(words)).capitalize() + "."


def test_decoder_finds_the_best_labels():
    for _ in range(50):
        page = [Block("x", (f"in:{RNG.choice('abcd')}",), 0) for _ in range(RNG.randint(1, 8))]
        model = ChainModel({f"in:{c}": RNG.gauss(0, 2) for c in "abcd"}, [[RNG.gauss(0, 2) for _ in "ab"] for _ in "ab"])

        def value(labels):
            return sum(model.score(b) for b, on in zip(page, labels) if on) + sum(model.follow[a][b] for a, b in itertools.pairwise(labels))
        best = max(itertools.product((False, True), repeat=len(page)), key=value)
        assert value(model.main_blocks(page)) == pytest.approx(value(best))


def page(menu, article, notice):
    links = "".join(f"<li><a href=x>{RNG.choice(('Home', 'News', 'Shop', 'About us'))}</a></li>" for _ in range(RNG.randint(3, 8)))
    body = "".join(f"<p>{sentence(RNG.randint(25, 90))}</p>" for _ in range(RNG.randint(2, 9)))
    return f"<html><body><{menu}><ul>{links}</ul></{menu.split()[0]}><{article}>{body}</{article.split()[0]}><{notice}>© Someone</{notice.split()[0]}></body></html>", body


def test_pages_with_unknown_names(spark):
    schema = "page_id long, url string, html string"
    known = spark.createDataFrame([(i, None, page("nav", RNG.choice(("article", "main")), "footer")[0]) for i in range(150)], schema)
    held = [page("div class=qorv", "div class=zemp", "div id=wult") for _ in range(60)]
    found = main_text(spark.createDataFrame([(i, None, h) for i, (h, _) in enumerate(held)], schema), train_on(known)).collect()
    right = sum(r["text"] == "\n".join(b.text for b in blocks(held[r["id"]][1])) for r in found)
    assert right >= 54


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text(empty, train_on(empty)).count() == 0
