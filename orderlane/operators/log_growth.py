"""What a later export adds to an event log that earlier exports built."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlane.operators.copies import COPIES, expand_copies
from orderlane.operators.events import IDENTITY, REVIEW_TYPES, event_id, payload_json

# What makes two events the same one, however the rest of their rows has changed between exports.
SAME_EVENT = ("event_type", "event_time", "original_order_id", "original_review_id")
LOG_COLUMNS = ("event_id", "event_time", "event_type", "order_id", "payload_json")


def lacking_copies(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The distinct ``events`` of which there are more copies than ``stored`` events count (``__had``).

    Stored events lack a row hash and so come first among the same events: one running sum tells both
    how many are stored and how many copies lie before a row. The payload's copy of the source order id
    is left out meanwhile: with two such columns, Spark does not see that both inputs lie by order.
    """
    rows = events.drop("p_original_order_id").withColumn("__had", F.lit(0).cast("bigint"))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn(COPIES, F.lit(0).cast("bigint")), allowMissingColumns=True)
    so_far = Window.partitionBy(*SAME_EVENT).orderBy("row_hash").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumns({"__had": F.sum("__had").over(so_far), "__upto": F.sum(COPIES).over(so_far)})
            .withColumn("__before", F.greatest("__had", F.col("__upto") - F.col(COPIES)))
            .withColumn(COPIES, F.col("__upto") - F.col("__before")).filter(F.col(COPIES) > 0)
            .withColumn("p_original_order_id", F.col("original_order_id")))


def lacking_events(order_events: DataFrame, review_events: DataFrame, log: DataFrame | None) -> DataFrame:
    """The distinct events that ``log`` lacks, repeats counted, spelled out one row a copy.

    An event is known by its type, time, source order and source review. If the export holds it m
    times and the log k times, m - k copies are added. Copies are numbered on from those in the log,
    so that no event id comes twice. A changed payload alone, such as an order's new status, adds
    nothing, and an event stored before its order was known keeps its empty order id.

    Order events carry wide payloads and come partitioned by order. The stored ones are brought to
    them by order id, so that the payloads are not shuffled to be compared.
    """
    stored_orders = stored_reviews = None
    if log is not None:
        had = log.groupBy(*SAME_EVENT).agg(F.count(F.lit(1)).alias("__had"))
        of_review = F.col("event_type").isin(*REVIEW_TYPES)
        stored_orders, stored_reviews = had.filter(~of_review).repartition("original_order_id"), had.filter(of_review)
    new = lacking_copies(order_events, stored_orders).unionByName(lacking_copies(review_events, stored_reviews)) \
        .withColumn("payload_json", payload_json())
    needed = dict.fromkeys([*LOG_COLUMNS[1:], *IDENTITY, "__before", COPIES])
    return expand_copies(new.select(*needed)).select(
        event_id(F.col("__before") + F.col("ordinal")).alias("event_id"), *LOG_COLUMNS[1:], "original_order_id", "original_review_id")
