"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly in tiles.

A fingerprint's tile is the number of bits set in each of its four quarters. Two fingerprints
that differ in r bits differ by at most r in the sum of those counts, so only tiles that close
are compared, with exclusive-or and bit counts in numpy. Each tile sends its fingerprints to its
near neighbours on one side; every pair within reach meets exactly once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.llm.components import connected_components
from orderlane.llm.storage import stored

SEED = 42
HOME_BLOCK, VISITOR_BLOCK = 2048, 2048


def fingerprint(text: str | None, words: int = 3) -> int:
    """The majority vote, bit by bit, of the XXH64 hashes of the text's word shingles; 0 without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    starts = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20) + 1
    first = [0, *starts.tolist()]
    last = [*(starts - 1).tolist(), len(line)][min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(64, np.int64), len(last)
    for at in range(0, n, 65536):
        hashes = np.array([digest(line[i:j], SEED) for i, j in zip(first[at:at + 65536], last[at:at + 65536])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """``id`` and ``code`` (the fingerprint as a signed 64-bit number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["id", "code"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, code long")


def _tiles(codes: np.ndarray) -> np.ndarray:
    """Bits set in each quarter, as a number in base 32."""
    quarters = np.bitwise_count(codes[:, None].view(np.uint16).reshape(-1, 4)).astype(np.int64)
    return quarters @ np.array([32**3, 32**2, 32, 1])


def _steps(radius: int) -> np.ndarray:
    """The later half of the steps between tiles whose counts differ by ``radius`` at most."""
    reach = range(-radius, radius + 1)
    return np.array([np.dot(s, [32**3, 32**2, 32, 1]) for s in itertools.product(reach, repeat=4)
                     if s > (0, 0, 0, 0) and sum(map(abs, s)) <= radius], np.int64)


def _join_up(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the smaller of their groups' labels, until no link leads out of a group."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def _near(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)


def _compare_tile(home: tuple, visitors: Iterator[tuple], radius: int) -> Iterator[tuple]:
    """Links of one tile's rows among themselves and with those that visit it, as links to one row per group."""
    codes, ids = home
    n = len(codes)
    label = np.arange(n)
    for i in range(0, n, HOME_BLOCK):
        for j in range(i, n, HOME_BLOCK):
            a, b = _near(codes[i:i + HOME_BLOCK], codes[j:j + HOME_BLOCK], radius)
            _join_up(label, a + i, b + j)
    for seen, other in visitors:
        for at in range(0, len(seen), VISITOR_BLOCK):
            part = seen[at:at + VISITOR_BLOCK]
            both = np.concatenate([label, np.arange(n, n + len(part))])
            for i in range(0, n, HOME_BLOCK):
                a, b = _near(codes[i:i + HOME_BLOCK], part, radius)
                _join_up(both, a + i, b + n)
            label, found = both[:n], np.flatnonzero(both[n:] < n)
            yield other[at:at + VISITOR_BLOCK][found], ids[both[n:][found]]
    found = np.flatnonzero(label != np.arange(n))
    yield ids[found], ids[label[found]]


def near_links(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` that join up all ids whose codes differ in at most ``radius`` bits.

    ``codes`` holds each ``code`` once, with an ``id``. Instead of all pairs, each tile returns at
    most one link per row that it has seen, enough to connect the same groups.
    """
    steps = _steps(radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, ident = (np.asarray(batch.column(i)) for i in (0, 1))
            home = _tiles(np.ascontiguousarray(code).view(np.uint64))
            for step in (0, *steps):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (home + step, np.full(len(home), bool(step)), code, ident)],
                    ["tile", "visits", "code", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in itertools.groupby(_runs(batches), key=lambda run: run[0]):
            own: list[tuple] = []
            rest: Iterator[tuple] = iter(())
            for _, visits, code, ident in parts:
                if visits:
                    rest = itertools.chain([(code, ident)], ((c, i) for _, _, c, i in parts))
                    break
                own.append((code, ident))
            if not own:
                continue
            for a, b in _compare_tile(tuple(map(np.concatenate, zip(*own))), rest, radius):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    tiles = codes.select("code", "id").mapInArrow(deal, "tile long, visits boolean, code long, id long")
    return tiles.repartition("tile").sortWithinPartitions("tile", "visits").mapInArrow(compare, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The sorted rows, cut wherever the tile or the role changes: (tile, visits, codes, ids)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        tile, visits = np.asarray(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
        code, ident = np.asarray(batch.column(2)).view(np.uint64), np.asarray(batch.column(3))
        cuts = np.flatnonzero((np.diff(tile) != 0) | (visits[1:] != visits[:-1])) + 1
        for i, j in itertools.pairwise([0, *cuts.tolist(), len(tile)]):
            yield int(tile[i]), bool(visits[i]), code[i:j], ident[i:j]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    radius: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component`` (smallest id of its group) of every row.

    Words are runs without ASCII white space, A-Z in lower case. A null or blank text has
    fingerprint zero and is linked like any other; a text shorter than a shingle is one shingle.
    Repeated rows return as often as they come; rows without an id return without a component. An
    empty table gives an empty result; other columns are ignored.
    """
    found = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    codes = stored(found.filter("id IS NOT NULL").groupBy("code").agg(F.min("id").alias("id")), "codes")
    groups = connected_components(near_links(codes, radius))
    named = codes.join(groups, codes["id"] == groups["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component"))
    return found.join(named, "code", "left").select(
        "id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))
