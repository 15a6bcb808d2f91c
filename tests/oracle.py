"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "shop_orders", "order_lines", "order_payments", "order_reviews", "buyers", "sellers",
    "products", "category_names", "event_messages",
)
CLOCK_COLUMNS = ("updated_at", "consumed_at")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(df, folder: str, sql: str, ignore=CLOCK_COLUMNS) -> None:
    """Assert that both sides hold the same multiset of rows over the shared columns."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    keep = [c for c in s_cols if c not in ignore]
    missing = [c for c in keep if c not in d_cols]
    assert not missing, f"DuckDB result lacks columns {missing}"
    si = [s_cols.index(c) for c in keep]
    di = [d_cols.index(c) for c in keep]
    left = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_ref = list((right - left).elements())[:5]
    assert left == right, (
        f"{sum(left.values())} spark rows vs {sum(right.values())} DuckDB rows\n"
        f"columns {keep}\nonly in spark: {only_spark}\nonly in DuckDB: {only_ref}"
    )
