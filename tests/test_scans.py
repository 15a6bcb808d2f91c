"""Running totals against a plain loop, with groups that span partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlane.operators.scans import running


def expected(rows, keyed):
    state, out = {}, []
    for key, at, value in sorted(rows, key=lambda r: (keyed and r[0] is not None, keyed and r[0] or "", r[1])):
        total, most, last = state.get(keyed and key, (None, None, None))
        out.append((key, at, value, total, most, last))
        seen = [x for x in (most, value) if x is not None]
        state[keyed and key] = (total if value is None else (total or 0) + value, max(seen, default=None), at)
    return out


def test_running_totals(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None, f"k{i % 40}"]), i, rng.choice([None, *range(-9, 9)])) for i in range(900)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, at int, value bigint")
    for keys in (["key"], []):
        got = running(table, keys, ["at"], total=(F.sum, "value"), most=(F.max, "value"), last=(F.max, F.struct("at", "value")))
        assert got.columns == ["key", "at", "value", "total", "most", "last"]
        found = sorted((r["key"] or "", r["at"], r["value"], r["total"], r["most"], r["last"] and r["last"]["at"]) for r in got.collect())
        assert [str(r) for r in found] == [str(r) for r in sorted((k or "", *rest) for k, *rest in expected(rows, bool(keys)))]
    assert running(table.limit(0), ["key"], ["at"], total=(F.sum, "value")).count() == 0
