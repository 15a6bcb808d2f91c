"""Benchmark items that turn up in documents, also edited or paraphrased in part.

Pairs of neighbouring words that a document shares with an item are seeds. However a copy's replaced
or missing words are spread, about a third of the item's pairs survive in any copy that scores half,
so a stretch of text with fewer is no candidate; how common an item is does not matter. A fixed-size
bit table lets each task pick out the places in its own texts that may hold seeds; a join names the
items. Candidates are aligned word by word (Smith-Waterman); the score is the share of the item that
the best local alignment covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlane.llm.storage import stored
from orderlane.llm.word_hashes import NOT_ALPHANUMERIC, hashed_words, mixed

TABLE_BITS = 24
MATCH, MISMATCH, GAP = 2, -1, -1
PASSAGE_COLUMNS = "row long, passage int, text string, seeds array<long>"


def _pairs(hashes: np.ndarray, doc: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of words ``apart`` places from each other in a document (0: single words), and where they start."""
    n = max(len(hashes) - apart, 0)
    at = np.flatnonzero(doc[:n] == doc[apart:])
    return mixed(hashes[at] * np.uint64(0x100000001B3) + hashes[at + apart] + np.uint64(apart)), at


def _item_seeds(items: DataFrame, least_score: float) -> DataFrame:
    """``item``, ``apart``, ``seed``, ``times`` (in the item), ``size`` (the item's words) and ``needed`` (seeds of a candidate).

    Of the pairs that must survive, half may be those that most items hold; these are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(w.doc, w.hash) for w in hashed_words(batch.column(1), NOT_ALPHANUMERIC, whole=True)]
            if not held:
                continue
            doc, hashes = (np.concatenate(x) for x in zip(*held))
            size = np.bincount(doc, minlength=batch.num_rows)
            # One replaced word can leave three words without neighbours, but not without the outer two.
            for apart, fit in enumerate((size == 1, size > 1, size == 3)):
                seeds, at = _pairs(hashes, doc, apart)
                keep = fit[doc[at]]
                own = doc[at[keep]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), pa.array(np.full(len(own), apart, np.int32)),
                     pa.array(seeds[keep].view(np.int64)), pa.array(size[own].astype(np.int64))], ["item", "apart", "seed", "size"])

    seeds = items.mapInArrow(run, "item long, apart int, seed long, size long").groupBy("item", "apart", "seed", "size").agg(F.count("*").alias("times"))
    spread = seeds.groupBy("seed").agg(F.count("*").alias("items"))
    surviving = F.greatest(F.ceil(F.col("size") * (4 * least_score - 1) / 3 - 1e-9) - 1, F.lit(1))
    common_first = Window.partitionBy("item", "size").orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    return seeds.join(spread, "seed").withColumns({"surviving": surviving, "upto": F.sum("times").over(common_first)}).filter(
        F.col("upto") > F.floor(F.col("surviving") / 2)).select(
        "item", "apart", "seed", "times", "size", (F.col("surviving") - F.floor(F.col("surviving") / 2)).alias("needed"))


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """A table of 2**24 bits with those of all seeds set, put together in a tree of tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
        for batch in batches:
            at = np.asarray(batch.column(0)).view(np.uint64) >> np.uint64(64 - TABLE_BITS)
            np.bitwise_or.at(table, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], ["bits"])

    tables = seeds.select("seed").mapInArrow(run, "bits binary").rdd.map(lambda r: np.frombuffer(r[0], np.uint8))
    return np.zeros(1 << TABLE_BITS - 3, np.uint8) | tables.treeAggregate(np.uint8(0), np.bitwise_or, np.bitwise_or)


def _passages(docs: DataFrame, table: np.ndarray, distances: list[int], reach: int) -> DataFrame:
    """Overlapping stretches of text that may hold seeds, with those seeds. Any ``reach`` words lie within one stretch."""
    bits = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, end, hashes, data, _ in hashed_words(batch.column(1), NOT_ALPHANUMERIC, whole=True):
                seeds, at = [], []
                for apart in distances:
                    pair, place = _pairs(hashes, doc, apart)
                    slot = pair >> np.uint64(64 - TABLE_BITS)
                    hit = bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0
                    seeds.append(pair[hit])
                    at.append(place[hit])
                seed, place = np.concatenate(seeds), np.concatenate(at)
                order = np.argsort(place, kind="stable")
                seed, place = seed[order], place[order]
                own, first = np.unique(doc[place], return_index=True)
                out: list[tuple] = []
                for row, i, j in zip(own.tolist(), first.tolist(), [*first[1:].tolist(), len(place)]):
                    low, high = np.searchsorted(doc, [row, row + 1]).tolist()
                    steps = np.unique((place[i:j] - low) // reach)
                    for step in np.union1d(steps, np.maximum(steps - 1, 0)).tolist():
                        a, b = low + step * reach, min(high, low + (step + 2) * reach)
                        x, y = np.searchsorted(place[i:j], [a, b]) + i
                        out.append((row, step, data[start[a]:end[b - 1]].tobytes().decode("utf-8", "replace"), np.unique(seed[x:y]).view(np.int64)))
                if out:
                    own, passage, text, seeds = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(own)), pa.array(passage, pa.int32()), pa.array(text), pa.array(seeds, pa.list_(pa.int64()))],
                        ["row", "passage", "text", "seeds"])

    return docs.mapInArrow(run, PASSAGE_COLUMNS)


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text).lower().split()


def alignment_score(item: list[str], passage: list[str]) -> float:
    """The best local alignment's score as a share of what the whole item would score."""
    if not item or not passage:
        return 0.0
    names = {w: i for i, w in enumerate(dict.fromkeys(item))}
    seen = np.array([names.get(w, -1) for w in passage])
    slide = np.arange(len(passage) + 1) * -GAP
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(seen == names[word], MATCH, MISMATCH))
        above = np.maximum.accumulate(row + slide) - slide
        best = max(best, int(above.max()))
    return best / (MATCH * len(item))


def _aligned(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [alignment_score(_words(a), _words(b)) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score, pa.float64())], ["row", "item", "score"])

    return pairs.mapInArrow(run, "row long, item long, score double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """``id``, ``item`` and ``score`` for every document that holds at least ``least_score`` of an item.

    Words are runs of letters and digits, in lower case. Null or empty texts and items match
    nothing; rows with null ids are left out; a repeated row is reported once; an empty table on
    either side gives an empty result. Other columns are ignored.
    """
    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = stored(benchmark.filter(F.col(item_id_col).isNotNull()).select(
        F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("item_text")), "benchmark-items")
    seeds = stored(_item_seeds(items, least_score), "benchmark-seeds")
    sizes = seeds.agg(F.collect_set("apart"), F.max("size")).first()
    # A copy that scores half has at most as many words too many as the item has words.
    passages = stored(_passages(rows, _bit_table(seeds), sorted(sizes[0]) or [1], 2 * int(sizes[1] or 1)), "passages")
    hits = passages.select("row", "passage", F.explode("seeds").alias("seed")).join(seeds, "seed")
    candidates = stored(hits.groupBy("row", "passage", "item").agg(F.sum("times").alias("n"), F.min("needed").alias("needed")).filter("n >= needed").select(
        "row", "passage", "item"), "leak-candidates")
    pairs = candidates.join(passages.drop("seeds"), ["row", "passage"]).join(items, "item")
    return _aligned(pairs.select("row", "item", "item_text", "text")).filter(F.col("score") >= least_score).groupBy(
        F.col("row").alias("id"), "item").agg(F.max("score").alias("score"))
