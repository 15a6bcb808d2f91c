"""Texts of many scripts and malformed pages. All of them are made up for the tests."""

from __future__ import annotations

import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from orderlane.llm.html_blocks import blocks
from orderlane.llm.queries import tokenizer_file
from orderlane.llm.token_transducer import token_counts

SCRIPTS = [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x17F), (0x370, 0x3FF), (0x400, 0x4FF), (0x531, 0x587), (0x5D0, 0x5EA), (0x620, 0x64A), (0x905, 0x939),
           (0x985, 0x9B9), (0xB85, 0xBB9), (0xE01, 0xE3A), (0x10A0, 0x10FF), (0x1200, 0x137F), (0x1780, 0x17B3), (0x3041, 0x3096), (0x30A1, 0x30FA),
           (0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0x1F300, 0x1FAFF), (0x2190, 0x22FF), (0x21, 0x2F)]


def test_counts_of_many_scripts_in_one_block(spark):
    rng = random.Random(6)
    letter = lambda scripts: next(c for c in iter(lambda: chr(rng.randint(*rng.choice(scripts))), None) if unicodedata.category(c) != "Cn")
    texts = [" ".join("".join(letter(scripts) for _ in range(rng.randint(1, 9))) for _ in range(12)) for scripts in ([s] for s in SCRIPTS * 20)]
    texts += ["\x1c", "\x1f a", "a \x1d", " \x1e\x1e ", "\x1cword\x1c", "\x00", "\x7f x"]
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    got = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1), vocabulary).collect()
    assert {r["id"]: r["n_tokens"] for r in got} == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


@pytest.mark.parametrize("page, texts", [
    *[(f"<p>One<{tag}><g>x</g><p>Two</p><p>Three", ["One", "Two", "Three"]) for tag in ("svg", "canvas", "object", "select", "noscript", "template")],
    ("<svg><path><p>One</p><svg><path></svg><p>Two", ["One", "Two"]),
    ("<noscript><p>no</p></noscript><template><div>no<template>no</template></div></template><p>One", ["One"]),
    ("<p title=it's>One</p><p>it's Two", ["One", "it's Two"]),
    ("<p title=\"x>One</p><p>Two", ["One", "Two"]),
    ("<p title=\"x>One</p><a href=\"y\">Two</a>", ["One", "Two"]),
    ("<p title='a > b' class=\"c\">One<script>'<p>'</p><p>Two", ["One"]),
])
def test_malformed_pages_keep_their_text(page, texts):
    assert [b.text for b in blocks(page)] == texts
