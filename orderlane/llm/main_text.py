"""The main text of web pages: a linear-chain conditional random field over a page's blocks.

Every block is main text or not. What speaks for either are the tags and names of the elements
around it, how its text looks and how much of the page's text lies beside it in the same element;
what its neighbours are counts too. The model is trained on
labelled pages and decoded by the Viterbi algorithm. The labels come from real pages that mark
their article (``marked_pages``), with the marks hidden in every other one, so that the model also
learns to do without. ``labelled_pages`` adds layouts that the sample may lack, made from the
blocks of real pages; part of these have names that say nothing.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.llm.html_blocks import Block, blocks
from orderlane.llm.storage import stored

#: Elements that hold an article, and what surrounds or interrupts one.
ARTICLE = ("article", "main", "div class=content", "div class=post-body", "div id=main-content", "div class=entry-content",
           "section class=article-text", "div class=story", "article class=post", "div role=main")
MENU = ("nav", "div class=menu", "div id=navigation", "ul class=nav-links", "header", "div class=breadcrumbs", "div class=top-bar", "div role=navigation")
NOTICE = ("div class=ad", "div class=advert", "aside", "div class=sidebar", "div class=cookie-notice", "div class=banner", "div class=promo",
          "div class=newsletter-signup", "form", "div id=consent", "aside class=related", "div class=sponsored", "div class=share-buttons", "div role=alert")
AFTER = ("footer", "div class=footer", "div id=comments", "section class=comments", "ol class=comment-list", "div class=related-posts",
         "div class=copyright", "aside class=widget", "div class=replies", "form class=reply", "div class=disqus")
#: Tags that mark an article, and tags for what is no part of it even inside.
MARKS = frozenset({"in:article", "in:main"})
ASIDES = frozenset({"in:nav", "in:aside", "in:footer", "in:form"})
SAMPLE_PAGES, TRAINING_PAGES, PASSES = 200, 600, 8
#: Shares of the made layouts without telling names, and of the blocks around their articles that are cut short.
UNNAMED, SHORT_ASIDES = 0.25, 0.8


@dataclass
class ChainModel:
    """Weights of the features for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    follow: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def __post_init__(self):
        self.of_path = lru_cache(1 << 14)(lambda path: sum(self.weights.get(f, 0.0) for f in set(path)))

    def __reduce__(self):
        return ChainModel, (self.weights, self.follow)

    def score(self, block: Block) -> float:
        return self.of_path(block.path) + sum(self.weights.get(f, 0.0) for f in _looks(block))

    def main_blocks(self, page: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks."""
        if not page:
            return []
        page = _placed(page)
        (a, b), (c, d) = self.follow
        off, on, steps = 0.0, self.score(page[0]), []
        for block in page[1:]:
            steps.append((off + a < on + c, off + b < on + d))
            off, on = max(off + a, on + c), max(off + b, on + d) + self.score(block)
        label = off < on
        labels = [label]
        for from_off, from_on in reversed(steps):
            label = from_on if label else from_off
            labels.append(label)
        return labels[::-1]


def _placed(page: list[Block]) -> list[Block]:
    """The blocks with a word in their paths for how much of the page's text their parent element holds."""
    sizes: dict[tuple[str, ...], int] = {}
    parents = {path: path[:max((i for i, p in enumerate(path) if p.startswith("in:")), default=0)] for path in {b.path for b in page}}
    for b in page:
        sizes[parents[b.path]] = sizes.get(parents[b.path], 0) + len(b.text)
    total = sum(sizes.values())
    kinds = {path: "beside:" + ("most" if 2 * sizes[up] > total else "much" if 5 * sizes[up] > total else "little") for path, up in parents.items()}
    return [b._replace(path=(*b.path, kinds[b.path])) for b in page]


def _looks(block: Block) -> tuple[str, ...]:
    n = len(block.text)
    return ("length:" + ("short" if n < 25 else "line" if n < 80 else "paragraph" if n < 400 else "long"),
            "links:" + ("none" if not block.linked else "some" if 2 * block.linked < n else "most"),
            "sentence" if block.text[-1] in ".!?…\"”" else "no sentence", "copyright" if "©" in block.text else "no copyright")


def marked_pages(pages: list[str]) -> Iterator[tuple[list[Block], list[bool]]]:
    """The pages that mark an article, and which of their blocks it holds; every other page loses its marks."""
    hide = False
    for body in pages:
        page = blocks(body)
        labels = [not MARKS.isdisjoint(b.path) and ASIDES.isdisjoint(b.path) for b in page]
        if any(labels):
            yield [b._replace(path=tuple(p for p in b.path if p not in MARKS)) for b in page] if hide else page, labels
            hide = not hide


def labelled_pages(texts: list[str], pages: int = TRAINING_PAGES, seed: int = 5, unnamed: float = 0) -> Iterator[tuple[list[Block], list[bool]]]:
    """Pages in common layouts, filled with ``texts``, and which of their blocks are main text.

    A share ``unnamed`` of them have no class names, ids or roles that tell what an element holds.
    """
    rng = random.Random(seed)
    texts = texts or ["A line of text.", "Another line"]

    def put(holder: str, tags: tuple[str, ...], n: int, main: bool, linked: bool = False) -> list[tuple[Block, bool]]:
        tag, _, name = holder.partition(" ")
        names = tuple(f"name:{p}" for p in name.partition("=")[2].replace("-", " ").split())
        outer = ("in:html", "in:body", *(() if rng.random() < 0.7 else ("in:div", "name:page")), f"in:{tag}", *names)
        out = []
        for _ in range(n):
            text = rng.choice(texts)
            if linked or not main and rng.random() < SHORT_ASIDES:
                text = text[:rng.randint(3, 30 if linked else 120)].strip() or "Home"
            if tag in ("footer",) or "copyright" in name:
                text = "© " + text if rng.random() < 0.6 else text
            out.append((Block(text, (*outer, *tags), len(text) if linked else 0), main))
        return out

    for _ in range(pages):
        page = [x for _ in range(rng.randint(0, 2)) for x in put(rng.choice(MENU), rng.choice((("in:ul", "in:li"), ("in:li",), ())), rng.randint(1, 7), False, True)]
        page += [x for _ in range(rng.randint(0, 2)) for x in put(rng.choice(NOTICE), rng.choice(((), ("in:p",))), rng.randint(1, 2), False)]
        article = rng.choice(ARTICLE)
        page += put(article, ("in:h1",), rng.randint(0, 1), True)
        for _ in range(rng.randint(1, 3)):
            page += put(article, rng.choice((("in:p",), ("in:p",), ("in:p",), (), ("in:h2",), ("in:ul", "in:li"), ("in:blockquote", "in:p"))), rng.randint(1, 6), True)
            if rng.random() < 0.2:
                inner = put(rng.choice(NOTICE), (), 1, False)
                outer = put(article, (), 1, True)[0][0].path
                page += [(b._replace(path=outer + b.path[2:]), main) for b, main in inner]
        page += [x for _ in range(rng.randint(0, 3)) for x in put(rng.choice(AFTER), rng.choice(((), ("in:p",), ("in:ul", "in:li"))), rng.randint(1, 4), False, rng.random() < 0.3)]
        if rng.random() < unnamed:
            page = [(b._replace(path=tuple(p for p in b.path if p.startswith("in:"))), main) for b, main in page]
        yield [b for b, _ in page], [main for _, main in page]


def train_chain(pages: list[tuple[list[Block], list[bool]]], passes: int = PASSES, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Maximise the labels' likelihood by gradient steps, a page at a time (forward-backward algorithm).

    The model is the mean of the weights after each pass of the second half, which evens out single pages.
    """
    weights: dict[str, float] = {}
    follow = [[0.0, 0.0], [0.0, 0.0]]
    ends: list[tuple[dict[str, float], list[list[float]]]] = []
    add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
    for turn in range(passes):
        step = rate / (1 + turn)
        for page, labels in pages:
            if not page:
                continue
            features = [{*b.path, *_looks(b)} for b in _placed(page)]
            scores = [sum(weights.get(f, 0.0) for f in fs) for fs in features]
            ahead = [(0.0, scores[0])]
            for s in scores[1:]:
                off, on = ahead[-1]
                ahead.append((add(off + follow[0][0], on + follow[1][0]), s + add(off + follow[0][1], on + follow[1][1])))
            total = add(*ahead[-1])
            back = [(0.0, 0.0)]
            for s in reversed(scores[1:]):
                off, on = back[-1]
                back.append((add(off + follow[0][0], on + s + follow[0][1]), add(off + follow[1][0], on + s + follow[1][1])))
            back.reverse()
            slope = [[0.0, 0.0], [0.0, 0.0]]
            for i in range(1, len(page)):
                for a in (0, 1):
                    for b in (0, 1):
                        chance = exp(ahead[i - 1][a] + follow[a][b] + b * scores[i] + back[i][b] - total)
                        slope[a][b] += (labels[i - 1] == a and labels[i] == b) - chance
            for fs, main, f, b in zip(features, labels, ahead, back):
                miss = step * (main - exp(min(0.0, f[1] + b[1] - total)))
                for name in fs:
                    weights[name] = weights.get(name, 0.0) * (1 - step * decay) + miss
            for a in (0, 1):
                for b in (0, 1):
                    follow[a][b] += step * slope[a][b] / len(page)
        if 2 * turn >= passes:
            ends.append((dict(weights), [row[:] for row in follow]))
    mean = lambda values: sum(values) / len(ends)
    return ChainModel({name: mean([w.get(name, 0.0) for w, _ in ends]) for name in weights},
                      [[mean([f[a][b] for _, f in ends]) for b in (0, 1)] for a in (0, 1)])


def train_on(pages: DataFrame, body_col: str = "html") -> ChainModel:
    """A model trained on at most ``SAMPLE_PAGES`` pages, picked by a hash, and on layouts filled with their blocks."""
    body = F.col(body_col).cast("string")
    sample = pages.select(body.alias("body"), F.xxhash64(body).alias("key")).filter("body IS NOT NULL").orderBy("key").limit(SAMPLE_PAGES)
    bodies = [row["body"] for row in stored(sample, "page-sample").orderBy("key", "body").select("body").collect()]
    texts = sorted({b.text for body in bodies for b in blocks(body)})
    return train_chain([*marked_pages(bodies), *labelled_pages(texts, unnamed=UNNAMED)])


def main_text(pages: DataFrame, model: ChainModel, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text`` of every page: its main blocks in order, one to a line.

    A null or empty page, or one without main text, has an empty text. Repeated rows, null ids and
    null urls are kept as they come; an empty table gives an empty result; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(body_col).cast("string").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for body in batch.column(2):
                page = blocks(body.as_py() or "")
                texts.append("\n".join(b.text for b, main in zip(page, model.main_blocks(page)) if main))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "url"))
    return rows.mapInArrow(run, f"{kinds}, text string")
