"""Heavily repeated source rows: counted, not carried, and spelled out in spread pieces.

The rows are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlane.operators import events as EV
from orderlane.operators.copies import collapse_copies, expand_copies
from orderlane.schemas import EXPORT_SCHEMAS

HOT = 25_000


def _tables(spark):
    order = ("hot", "c1", "canceled", "2018-01-02 09:00:00", "2018-01-02 10:00:00", None, None, "2018-01-09 00:00:00")
    other = ("cold", "c1", "delivered", "2018-01-03 09:00:00", None, "2018-01-04 09:00:00", "2018-01-05 09:00:00",
             "2018-01-09 00:00:00")
    rows = {
        "shop_orders": [other],
        "order_lines": [("hot", 1, "p1", "s1", "2018-01-03 00:00:00", 1.0, 0.5)],
        "order_payments": [("hot", 1, "boleto", 1, 1.5)],
        "order_reviews": [("r1", "hot", 5, None, None, "2018-01-04 00:00:00", "2018-01-05 00:00:00")] * 3,
        "buyers": [("c1", "u1", "01001", "city", "SP")] * 2,
        "sellers": [("s1", "01002", "city", "SP")],
        "products": [("p1", "cat")],
        "category_names": [("cat", "cat_en")],
    }
    frames = {name: spark.createDataFrame(data, EXPORT_SCHEMAS[name]) for name, data in rows.items()}
    frames["shop_orders"] = frames["shop_orders"].unionByName(
        spark.range(HOT).select(*[F.lit(v).cast("string").alias(f.name)
                                  for v, f in zip(order, EXPORT_SCHEMAS["shop_orders"].fields)]))
    return frames


def test_expand_restores_every_copy(spark):
    df = spark.createDataFrame([("a", 3), ("b", 25_001), ("c", 1)], "k string, copies bigint")
    out = expand_copies(df, piece_rows=10_000)
    counts = {r.k: (r["n"], r.lo, r.hi) for r in
              out.groupBy("k").agg(F.count("*").alias("n"), F.min("ordinal").alias("lo"),
                                   F.max("ordinal").alias("hi")).collect()}
    assert counts == {"a": (3, 1, 3), "b": (25_001, 1, 25_001), "c": (1, 1, 1)}
    assert out.select("k", "ordinal").distinct().count() == 25_005


def test_collapse_counts_null_rows_together(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None)], "x string, y string")
    assert sorted((r.x or "", r.copies) for r in collapse_copies(df).collect()) == [("", 1), ("a", 2)]


def test_hot_order_copies_get_distinct_stable_ids(spark):
    tables = _tables(spark)
    events = EV.SourceEvents(tables).all_events()
    # Each hot order row matches two buyer copies: created, approved, deadline and termination events.
    per_type = {r.event_type: r["count"] for r in
                events.filter((F.col("original_order_id") == "hot") & F.col("original_review_id").isNull())
                .groupBy("event_type").count().collect()}
    assert per_type == {t: 2 * HOT for t in
                        ("ORDER_CREATED", "PAYMENT_APPROVED", "SELLER_SHIPPING_DEADLINE_SET", "ORDER_TERMINATED")}
    assert events.select("event_id").distinct().count() == events.count()
    again = EV.SourceEvents(_tables(spark)).all_events()
    assert events.select("event_id").subtract(again.select("event_id")).count() == 0
    reviews = events.filter(F.col("event_type") == "REVIEW_CREATED").count()
    assert reviews == 3


def test_fold_reads_each_distinct_event_once(spark):
    src = EV.SourceEvents(_tables(spark))
    assert src.fold_input().count() < 20
