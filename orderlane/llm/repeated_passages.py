"""Passages of 50 words that an earlier document already holds, removed from all later ones.

Counting every window of a corpus exactly would shuffle it many times over, so a count-min sketch
goes first. Each window is counted under the least hash of the ten-word shingles inside it, which
equal windows share and neighbouring windows mostly share too; a document counts once. Partitions
send the cells they touch, and each block of cells is summed in one task. Counts can only be too
high, so a window whose cells all stay at one is in no other document. The second pass hashes the
windows that the sketch leaves open, sorts them by hash and document over all partitions and keeps
those that an earlier document starts too. However many documents share a passage, its windows
spread over partitions; what the cuts between partitions part is settled by one row for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.llm.storage import stored
from orderlane.llm.word_sequences import BASES, batches_by_size, rolling_hash, rolling_least, word_codes, words_of

WINDOW, SHINGLE = 50, 10
ROWS = 2
BLOCK_BITS = 20
#: Cells a row of the sketch: one for 16 bytes of text, about eight for each counted window. Beyond
#: 2**30 cells (128 MB a row) the sketch leaves more windows open; none is lost.
BYTES_PER_CELL, LEAST_BITS, MOST_BITS = 16, BLOCK_BITS, 30
HELD_CELLS = 1 << 21
SEEN_BEFORE, OPEN, LAST = 0, 1, 2


def _codes(words: np.ndarray, window: int, shingle: int) -> np.ndarray:
    """What each window is counted under."""
    return rolling_least(rolling_hash(words, shingle), window - shingle + 1)


def _cells(codes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each code in one row of the sketch, numbered over all rows."""
    return (codes * np.uint64(BASES[row]) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


def _blocks(cells: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Touched cells by block, each at most twice, as more says no more."""
    cells, counts = np.unique(cells, return_counts=True)
    cells = np.repeat(cells, np.minimum(counts, 2))
    cuts = np.flatnonzero(np.diff(cells >> BLOCK_BITS)) + 1
    for part in np.split(cells, cuts):
        yield int(part[0] >> BLOCK_BITS), (part & (1 << BLOCK_BITS) - 1).astype("<u4").tobytes()


def repeated_cells(texts: DataFrame, bits: int, window: int = WINDOW, shingle: int = SHINGLE) -> np.ndarray:
    """The merged sketch as one bit a cell: whether two documents or more may have touched it."""

    def touch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                codes = np.unique(_codes(word_codes(words_of(text.as_py())), window, shingle))
                if len(codes):
                    held += [_cells(codes, row, bits) for row in range(ROWS)]
                    size += ROWS * len(codes)
            if size > HELD_CELLS:
                yield _record(_blocks(np.concatenate(held)))
                held, size = [], 0
        if held:
            yield _record(_blocks(np.concatenate(held)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((block.as_py(), cells.as_py()) for b in batches for block, cells in zip(*b.columns))
        for block, parts in groupby(rows, key=lambda row: row[0]):
            counts = np.zeros(1 << BLOCK_BITS, np.uint8)
            for _, cells in parts:
                np.add.at(counts, np.frombuffer(cells, "<u4"), 1)
                np.minimum(counts, 2, out=counts)
            yield _record([(block, np.packbits(counts > 1, bitorder="little").tobytes())])

    touched = texts.mapInArrow(touch, "block int, cells binary")
    merged = touched.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, cells binary")
    sketch = np.zeros((ROWS << bits) // 8, np.uint8)
    size = (1 << BLOCK_BITS) // 8
    for row in merged.toLocalIterator():
        sketch[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["cells"], np.uint8)
    return sketch


def _record(rows) -> pa.RecordBatch:
    blocks, cells = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(cells, pa.binary())], ["block", "cells"])


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over windows sorted by hash, then document: which ones an earlier document of this partition starts.

    Windows of a partition's first hash that nothing here precedes stay open, as the partition
    before may hold the same hash; each partition ends with a row for its last hash.
    """
    last, first_doc, leading = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (np.asarray(batch.column(i)) for i in range(3))
        new = np.ones(len(doc), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = last != (high[0], low[0])
        group = np.cumsum(new)
        firsts = np.concatenate([[doc[0] if first_doc is None else first_doc], doc[new]])
        later = doc > firsts[group]
        leads = leading & (group == (1 if last is None else 0)) & ~later
        leading = leading and group[-1] == (1 if last is None else 0)
        last, first_doc = (high[-1], low[-1]), firsts[-1]
        keep = np.flatnonzero(later | leads)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(later[keep], SEEN_BEFORE, OPEN), pa.int32()), *batch.take(pa.array(keep)).columns],
                                         ["kind", *batch.schema.names])
    if last is not None:
        row = [LAST, *last, first_doc, None, None]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()])],
                                         ["kind", *batch.schema.names])


def repeated_windows(docs: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``id``, ``version`` and ``start`` of every window that also starts in a document with a smaller id.

    ``docs`` has ``id``, ``version`` (tells apart texts of one id) and ``text``.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(size / BYTES_PER_CELL + 1))))
    sketch = spark.sparkContext.broadcast(repeated_cells(docs.select("text"), bits, window, shingle))

    def repeated(codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), bool)
        for row in range(ROWS):
            cells = _cells(codes, row, bits)
            found &= (sketch.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ident, version, text in zip(*batch.columns):
                words = word_codes(words_of(text.as_py()))
                start = np.flatnonzero(repeated(_codes(words, window, shingle)))
                if len(start):
                    high = rolling_hash(words, window)[start].view(np.int64)
                    low = (rolling_hash(words, window, BASES[1])[start] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(high), pa.array(low), pa.array(np.full(len(start), ident.as_py(), np.int64)),
                         pa.array(np.full(len(start), version.as_py(), np.int32)), pa.array(start.astype(np.int32))],
                        ["high", "low", "id", "version", "start"])

    windows = docs.filter("id IS NOT NULL").select("id", "version", "text").mapInArrow(
        open_windows, "high long, low int, id long, version int, start int")
    order = ["high", "low", "id"]
    found = stored(windows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _later_copies, "kind int, high long, low int, id long, version int, start int"), "repeated-windows")
    ends = found.filter(F.col("kind") == LAST).select("high", "low", F.col("id").alias("first"))
    left_open = found.filter(F.col("kind") == OPEN)
    settled = left_open.join(F.broadcast(ends), [left_open["high"] == ends["high"], left_open["low"] == ends["low"],
                                                 left_open["id"] > ends["first"]], "left_semi")
    return found.filter(F.col("kind") == SEEN_BEFORE).unionByName(settled).select("id", "version", "start")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    shingle: int = SHINGLE) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the ``kept`` text of every row.

    A word goes if it lies in a window of ``window`` words that also starts in a document with a
    smaller id; windows are those of the input. Rows that share an id keep what they have in
    common, and repeated rows return as often as they come. Rows without an id lose nothing and
    take nothing from others. A null or blank text has no words; a text shorter than a window stays
    whole. An empty table gives an empty result; other columns are ignored.
    """
    batches_by_size(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text).alias("version"), text.alias("text"))
    starts = repeated_windows(docs, window, shingle).groupBy("id", "version").agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = words_of(text.as_py())
                own = np.asarray(starts.values) if starts.is_valid else ()
                sizes.append(len(words))
                if len(own):
                    steps = np.bincount(own, minlength=len(words) + 1) - np.bincount(own + window, minlength=len(words) + 1)
                    words = list(compress(words, np.cumsum(steps)[:-1] == 0))
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    return docs.join(starts, ["id", "version"], "left").select("id", "text", "starts").mapInArrow(
        cut, "id long, n_words long, n_removed long, kept string")
