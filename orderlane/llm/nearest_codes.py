"""Nearest vectors by multi-index hashing of learned binary codes.

Vectors are centred, turned by a learned rotation and cut to signs, which gives 64-bit codes that
keep neighbours close. Each code is indexed under each of its eight bytes. If two codes differ in
at most r bits, one of their bytes differs in at most r // 8 bits, so looking up all bytes that
near finds every code within r. The codes found are checked, and their vectors ranked by exact
distance. The radius is learned too: the least that holds nearly all true neighbours, among all
vectors, of some sample queries. A query that finds too few codes within it is asked again without one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlane.llm.storage import stored

BITS, PARTS = 64, 8
#: The rotation is learned from at most ``SAMPLE`` vectors, picked by a hash of their ids, and the radius
#: from the neighbours that the first ``SAMPLE_QUERIES`` of these have among all vectors.
SAMPLE, SAMPLE_QUERIES = 10_000, 200
SHARD_ROWS = 8192
#: Share of the sample queries' true neighbours that the radius must hold.
HELD = 0.985


@dataclass
class Codes:
    mean: np.ndarray
    turn: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.mean) @ self.turn > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


def _fit(vectors: np.ndarray, rounds: int = 30) -> Codes:
    """Principal directions, turned until their signs lose least (at most ``BITS`` of them, fewer are repeated at random)."""
    rng = np.random.default_rng(1)
    mean = vectors.mean(0)
    centred = vectors - mean
    values, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :BITS]
    wide = directions.shape[1]
    turn = np.linalg.qr(rng.normal(size=(wide, wide)))[0]
    flat = centred @ directions
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    whole = directions @ turn
    if wide < BITS:
        whole = np.hstack([whole, directions @ rng.normal(size=(wide, BITS - wide))])
    return Codes(mean, whole, BITS)


def _learned_radius(rows: DataFrame, ids: np.ndarray, asked: np.ndarray, codes: Codes, k: int) -> int:
    """The least number of bits that holds ``HELD`` of the ``k`` nearest of all ``rows`` to the vectors ``asked``."""
    own, norms = codes.of(asked), (asked**2).sum(1)[:, None]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart, bits = np.empty((len(asked), 0)), np.empty((len(asked), 0), np.uint8)
        for batch in batches:
            if not len(batch):
                continue
            part = _matrix(batch.column(1))
            far = norms - 2 * asked @ part.T + (part**2).sum(1)
            far[ids[:, None] == np.asarray(batch.column(0))] = np.inf
            apart, bits = np.hstack([apart, far]), np.hstack([bits, np.bitwise_count(own[:, None] ^ codes.of(part))])
            if apart.shape[1] > k:
                best = np.argpartition(apart, k - 1, axis=1)[:, :k]
                apart, bits = np.take_along_axis(apart, best, 1), np.take_along_axis(bits, best, 1)
        query = np.repeat(np.arange(len(asked)), apart.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(apart.ravel()), pa.array(bits.ravel().astype(np.int32))], ["query", "apart", "bits"])

    found = rows.select("id", "vector").mapInArrow(nearest, "query long, apart double, bits int").filter("apart < double('inf')")
    first = F.row_number().over(Window.partitionBy("query").orderBy("apart", "bits"))
    held = found.withColumn("place", first).filter(F.col("place") <= k).agg(F.percentile("bits", HELD)).first()[0]
    return BITS if held is None else int(np.ceil(held))


class Shard:
    """Some of the vectors, indexed under every byte of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        self.coded = codes.of(vectors)
        parts = self.coded.view(np.uint8).reshape(-1, PARTS)
        self.order = np.argsort(parts, axis=0, kind="stable")
        self.ends = np.stack([np.searchsorted(np.sort(parts[:, p]), np.arange(257)) for p in range(PARTS)])
        reach = codes.radius // PARTS
        self.masks = np.array([sum(1 << b for b in bits) for n in range(reach + 1) for bits in itertools.combinations(range(8), n)], np.uint8)

    def within(self, code: np.uint64) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most the radius."""
        if self.codes.radius >= BITS:
            return np.arange(len(self.ids))
        found = np.zeros(len(self.ids), bool)
        for p, byte in enumerate(np.array([code]).view(np.uint8)):
            for probe in (self.masks ^ byte).tolist():
                found[self.order[self.ends[p, probe]:self.ends[p, probe + 1], p]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.coded[rows] ^ code) <= self.codes.radius]

    def nearest(self, query: int, vector: np.ndarray, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest rows within the radius, but for the query's own."""
        rows = self.within(code)
        rows = rows[self.ids[rows] != query]
        apart = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(1))
        best = np.lexsort((self.ids[rows], apart))[:k]
        return self.ids[rows[best]], apart[best]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows with a finite vector that is not all zero, in double precision."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.filter("id IS NOT NULL").filter(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``distance`` of the ``k`` nearest vectors of every row that ``queries`` picks.

    Distances are Euclidean, in double precision on the original vectors; ties go to the smaller id.
    Vectors that are null, all zero, or hold nulls or values that are not finite take no part, nor do
    those whose length is not the most common one, nor rows without an id. Rows that repeat a
    vector's id are candidates as often as they come, but never for queries of that id, and each id is
    asked once, by its smallest vector. With ``k`` or fewer candidates all are returned; an empty
    table gives an empty result.

    The vectors are dealt into shards of about ``SHARD_ROWS``; every query visits every shard, which
    returns its nearest, and the best of those are kept.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_col, vector_col)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query long, rank int, id long, distance double")
    rows = rows.filter(F.size("vector") == sizes["size"])
    total = rows.count()
    shards = -(-total // SHARD_ROWS)
    codes = learned_codes(rows, k)
    asked = _usable(vectors.filter(queries), id_col, vector_col).filter(F.size("vector") == sizes["size"])
    asked = stored(asked.groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries")
    found = stored(_search(rows, asked, codes, shards, k), "near-vectors")
    enough = found.groupBy(F.col("query").alias("id")).count().filter(F.col("count") >= k)
    again = stored(asked.join(enough, "id", "left_anti"), "queries-without-neighbours")
    if not again.isEmpty():
        found = found.join(again.select(F.col("id").alias("query")), "query", "left_anti").unionByName(
            _search(rows, again, replace(codes, radius=BITS), shards, k))
    best = Window.partitionBy("query").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query", "rank", "id", "distance")


def learned_codes(rows: DataFrame, k: int) -> Codes:
    """Codes and search radius for the ``id`` and ``vector`` of ``rows``, which are all of one length."""
    sample = stored(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE), "vector-sample").toArrow()
    ids, matrix = np.asarray(sample["id"]), _matrix(sample["vector"].combine_chunks())
    codes = _fit(matrix)
    return replace(codes, radius=_learned_radius(rows, ids[:SAMPLE_QUERIES], matrix[:SAMPLE_QUERIES], codes, k))


def _search(rows: DataFrame, asked: DataFrame, codes: Codes, shards: int, k: int) -> DataFrame:
    """``query``, ``id`` and ``distance`` of each shard's ``k`` nearest within the radius to every vector of ``asked``."""
    indexed = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    visits = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[tuple] = []
        shard = number = None
        for batch in batches:
            numbers, asks = np.asarray(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for i, j in itertools.pairwise([0, *cuts.tolist(), len(numbers)]) if len(numbers) else ():
                ids, part = np.asarray(batch.column(2))[i:j], _matrix(batch.column(3).slice(i, j - i))
                if numbers[i] != number:
                    own, shard, number = [], None, numbers[i]
                if not asks[i]:
                    own.append((ids, part))
                    continue
                if shard is None:
                    if not own:
                        continue
                    shard = Shard(*(np.concatenate(x) for x in zip(*own)), codes)
                for query, vector, code in zip(ids.tolist(), part, codes.of(part)):
                    found, apart = shard.nearest(query, vector, code, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), pa.array(found), pa.array(apart)], ["query", "id", "distance"])

    dealt = indexed.unionByName(visits).repartition(F.col("shard")).sortWithinPartitions("shard", "asks")
    return dealt.mapInArrow(search, "query long, id long, distance double")
