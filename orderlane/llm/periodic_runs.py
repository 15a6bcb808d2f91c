"""Periodic runs of words: stretches that repeat themselves, as stuck generators and pasted lists do.

A square is a stretch followed at once by its copy; squares of one period that overlap merge into a
run. They are caught by size. For each power of two, the text is cut into blocks of that many
words, and a completed block waits for its copy: every word that follows closes a suffix of the
block's length, whose rolling hash is held against the block two and three places before. That
meets every square with a half of two to four blocks, as such a half holds a whole block. A hit is
extended word by word to both sides, so hashes only propose and words decide. All comparisons of
one block size are a few numpy operations, and there are about log n sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.llm.word_sequences import batches_by_size, rolling_hash, words_of

LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements agree, read in growing steps."""
    at, step = 0, 32
    while at < len(left):
        differ = left[at:at + step] != right[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at += step
        step *= 2
    return len(left)


def _stretches(ids: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of every run of ``period``, by one comparison of the whole text with itself."""
    same = np.zeros(len(ids) - period + 2, np.int8)
    same[1:-1] = ids[period:] == ids[:-period]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    for start, end in edges[edges[:, 1] - edges[:, 0] >= period].tolist():
        yield start, end + period


def _caught(ids: np.ndarray, block: int, found: dict[tuple[int, int], int]) -> Iterator[tuple[int, int]]:
    """Where a completed block of ``block`` words has its copy two to four blocks on: (period, start of the block)."""
    codes = rolling_hash(ids, block)
    blocks = codes[::block]
    reach = np.zeros(len(ids), np.int64)
    for (start, end), period in found.items():
        if period <= block:
            reach[start] = max(reach[start], end)
    np.maximum.accumulate(reach, out=reach)
    for gap in (2, 3):
        later = codes[gap * block:]
        hits = np.flatnonzero(later == np.repeat(blocks, block)[:len(later)])
        home = hits // block * block
        hits, home = (x[reach[home] < hits + (gap + 1) * block] for x in (hits, home))
        yield from zip((hits + gap * block - home).tolist(), home.tolist())


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run of at least two periods, by start, then period.

    ``ids`` are equal where the words are. A block inside a known run whose period is no longer
    than the block shows nothing but multiples of that period, so it is passed over.
    """
    ids = ids.astype(np.uint64)
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(3, len(ids) // 2) + 1):
        for run in _stretches(ids, period):
            found.setdefault(run, period)
    block = 2
    while 4 * block <= len(ids):
        last, done = 0, 0
        for period, at in sorted(set(_caught(ids, block, found))):
            if period == last and at + block <= done:
                continue
            ahead = _agreeing(ids[at:len(ids) - period], ids[at + period:])
            behind = _agreeing(ids[:at][::-1], ids[period:at + period][::-1])
            last, done = period, at + ahead
            if ahead + behind >= period:
                found.setdefault((at - behind, at + ahead + period), period)
        block *= 2
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def text_runs(words: list[bytes], least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs of at least so many words and periods."""
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    return [(start, end - start, period) for start, end, period in find_runs(ids)
            if end - start >= max(least_words, least_periods * period)]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat: of each run, its first period stays."""
    if not runs:
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return b" ".join(compress(words, np.cumsum(steps)[:-1] == 0))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``runs`` (start, length, period), ``strongest`` of them and the ``collapsed`` text of every row.

    The strongest run has the most periods; ties go to the smaller start, then period. A null or
    blank text has no runs and an empty collapsed text. Repeated rows and null ids return as they
    come, an empty table gives an empty result, and other columns are ignored.
    """
    batches_by_size(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, strongest, texts = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                own = text_runs(words)
                named = [dict(zip(("start", "length", "period"), r)) for r in own]
                runs.append(named)
                strongest.append(max(named, default=None, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"])))
                texts.append(collapsed(words, own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "runs", "strongest", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"id long, runs array<{RUN}>, strongest {RUN}, collapsed string")
