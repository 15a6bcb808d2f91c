"""Extending a stored event log with later exports."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderlane.operators.events import SourceEvents
from orderlane.operators.log_growth import SAME_EVENT, lacking_copies
from orderlane.plans.publishing import extend_event_log
from orderlane.schemas import EXPORT_SCHEMAS


def exports(spark, orders, reviews=()):
    """The eight export tables with the given orders and reviews, made up for the test, and no other rows."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in EXPORT_SCHEMAS.items()}
    for name, rows in (("shop_orders", orders), ("order_reviews", reviews)):
        schema = EXPORT_SCHEMAS[name]
        tables[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return tables


def order(name, status="shipped", **times):
    return {"order_id": name, "customer_id": "c", "order_status": status, "order_purchase_timestamp": "2017-05-01 10:00:00",
            "order_estimated_delivery_date": "2017-06-01 00:00:00"} | times


def test_later_exports_add_only_what_is_new(spark, scratch_dir):
    out = f"{scratch_dir}/log"
    review = {"review_id": "r", "order_id": "a", "review_score": 5, "review_creation_date": "2017-05-20 00:00:00"}
    first = extend_event_log(exports(spark, [order("m"), order("m")], [review]), out).collect()
    assert Counter((r.event_type, r.order_id, r.load) for r in first) == {
        ("ORDER_CREATED", "ORD-000001", 1): 2, ("REVIEW_CREATED", None, 1): 1}

    later = exports(spark, [order("m", "delivered", order_delivered_customer_date="2017-05-09 08:00:00")] * 3 + [order("a")], [review])
    both = extend_event_log(later, out)
    added = both.filter(F.col("load") == 2).collect()
    assert Counter((r.event_type, r.order_id) for r in added) == {
        ("ORDER_CREATED", "ORD-000001"): 1, ("DELIVERED_TO_CUSTOMER", "ORD-000001"): 3, ("ORDER_CREATED", "ORD-000002"): 1}
    assert Counter(both.filter(F.col("load") == 1).collect()) == Counter(first)
    assert both.select("event_id").distinct().count() == both.count() == 8
    assert extend_event_log(later, out).count() == 8


def test_empty_exports_give_an_empty_log(spark, scratch_dir):
    out = f"{scratch_dir}/log"
    assert extend_event_log(exports(spark, []), out).count() == 0
    assert extend_event_log(exports(spark, [order("a")]), out).count() == 1


def test_events_are_compared_with_the_log_without_shuffling_their_payloads(spark):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as for tables too large to broadcast
    try:
        maps = spark.createDataFrame([("order", "a", "ORD-000001")], "map_name string, original_id string, readable_id string")
        events = SourceEvents(exports(spark, [order("a")]), maps).order_events()
        stored = events.groupBy(*SAME_EVENT).agg(F.count("*").alias("__had")).repartition("original_order_id")
        plan = lacking_copies(events, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    assert "Exchange" not in plan[plan.index("Window"):plan.index("Generate explode")]
