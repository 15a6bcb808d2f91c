"""The vector index on clustered vectors, and queries that come twice."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlane.llm.nearest_codes import learned_codes, nearest_vectors

COUNT, EACH = 20_000, 20


def clustered():
    rng = np.random.default_rng(4)
    return np.repeat(rng.normal(size=(COUNT // EACH, 64)), EACH, axis=0) + 0.2 * rng.normal(size=(COUNT, 64))


def test_few_clustered_vectors_are_candidates(spark):
    vectors = clustered()
    column = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, 64, dtype=np.int32), vectors.ravel())
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(COUNT), "embedding": column}))
    codes = learned_codes(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), 10)
    coded, asked = codes.of(vectors), range(0, COUNT, 100)
    assert np.mean([(np.bitwise_count(coded ^ coded[q]) <= codes.radius).mean() for q in asked]) < 0.02

    found: dict[int, set] = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r["query"], set()).add(r["id"])
    hits = 0
    for q in asked:
        apart = ((vectors - vectors[q]) ** 2).sum(1)
        apart[q] = np.inf
        assert len(found[q]) == 10
        hits += len(found[q] & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)


def test_repeated_queries_are_asked_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(0, [0.0, 1.0])] * 2
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=4).collect()
    assert [(r["rank"], r["id"], r["distance"]) for r in sorted(found)] == [(i, i, float(i)) for i in range(1, 5)]
