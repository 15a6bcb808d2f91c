"""Delivery reports derived from order state.

All reports read only five state columns (plus the customer state for the
region report), so Parquet scans prune the rest. Each report is a single
aggregate with partial aggregation before its shuffle; the daily report
emits a creation row and a delivery row per order and aggregates once,
instead of aggregating twice and full-joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCAN_COLUMNS = (
    "order_id",
    "seller_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PUBLISHED_SELLERS = 500


def scan_order_state(state: DataFrame) -> DataFrame:
    """The five state columns the delivery reports use, unchanged."""
    return state.select(*SCAN_COLUMNS)


def delivery_features(state: DataFrame, keep_null_seller: bool = False, extra=()) -> DataFrame:
    """Per order: creation and delivery days, calendar delivery days and a late flag.

    A NULL seller becomes ``''`` unless ``keep_null_seller``. ``delivery_days``
    counts calendar days, so 23:50 to 00:10 the next day is 1; negative values
    are kept. Late means delivered strictly after the estimate.
    """
    created = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    seller = F.col("seller_id") if keep_null_seller else F.coalesce(F.col("seller_id"), F.lit(""))
    return state.select(
        "order_id",
        seller.alias("seller_id"),
        created.alias("created_ts"),
        delivered.alias("delivered_ts"),
        estimated.alias("estimated_ts"),
        F.to_date(created).alias("created_date"),
        F.to_date(delivered).alias("delivered_date"),
        F.datediff(F.to_date(delivered), F.to_date(created)).alias("delivery_days"),
        F.when(estimated.isNotNull() & delivered.isNotNull() & (delivered > estimated), 1)
        .otherwise(0)
        .alias("is_late"),
        *extra,
    )


def order_delivery_metrics(features: DataFrame) -> DataFrame:
    """Every order with a delivery time, whatever its status."""
    return features.filter(F.col("delivered_ts").isNotNull()).select(
        "order_id", "seller_id", "created_ts", "delivered_ts", "estimated_ts", "delivery_days", "is_late"
    )


def daily_created(features: DataFrame) -> DataFrame:
    """Orders created per calendar day; orders without a purchase time form the NULL day."""
    return features.groupBy(F.col("created_date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("orders_created")
    )


def daily_delivered(features: DataFrame) -> DataFrame:
    """Deliveries and late deliveries per delivery day."""
    return (
        features.filter(F.col("delivered_ts").isNotNull())
        .groupBy(F.col("delivered_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("orders_delivered"),
             F.count_if(F.col("is_late") == 1).alias("late_deliveries"))
    )


def _day_rows(features: DataFrame) -> DataFrame:
    """A creation row and a delivery row per order, keyed by their day."""
    rows = F.array(
        F.when(F.col("created_date").isNotNull(),
               F.struct(F.col("created_date").alias("event_date"), F.lit(1).alias("created"),
                        F.lit(0).alias("delivered"), F.lit(0).alias("late"),
                        F.lit(None).cast("int").alias("days"))),
        F.when(F.col("delivered_ts").isNotNull() & F.col("delivered_date").isNotNull(),
               F.struct(F.col("delivered_date").alias("event_date"), F.lit(0).alias("created"),
                        F.lit(1).alias("delivered"), F.col("is_late").alias("late"),
                        F.col("delivery_days").alias("days"))),
    )
    return features.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r")).select("r.*")


def daily_kpi(features: DataFrame, with_average: bool = False) -> DataFrame:
    """Orders created, delivered and delivered late per day, newest first.

    Days with neither get no row; the NULL day is dropped. ``with_average``
    adds the mean calendar delivery days of that day's deliveries.
    """
    aggs = [
        F.sum("created").cast("bigint").alias("orders_created"),
        F.sum("delivered").cast("bigint").alias("orders_delivered"),
        F.sum("late").cast("bigint").alias("late_deliveries"),
    ]
    if with_average:
        aggs.append(F.avg("days").alias("avg_delivery_days"))
    return _day_rows(features).groupBy("event_date").agg(*aggs).orderBy(F.col("event_date").desc())


def daily_avg_delivery_days(features: DataFrame) -> DataFrame:
    """Mean calendar delivery days of the orders delivered on each report day."""
    return daily_kpi(features, with_average=True).select("event_date", "avg_delivery_days")


def _delivery_measures(delivered: DataFrame, key: str) -> DataFrame:
    return delivered.groupBy(key).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_late") == 1).alias("late_deliveries"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def seller_performance(features: DataFrame) -> DataFrame:
    """Per seller over delivered orders: count, late count and mean calendar days, ranked."""
    delivered = features.filter(F.col("delivered_ts").isNotNull())
    return _delivery_measures(delivered, "seller_id").orderBy(
        F.col("late_deliveries").desc(), F.col("delivered_orders").desc(), F.col("seller_id").asc()
    )


def seller_performance_corrected(features_with_null_sellers: DataFrame) -> DataFrame:
    """Seller performance leaving out deliveries that have no seller."""
    return seller_performance(features_with_null_sellers.filter(F.col("seller_id").isNotNull()))


def region_delay(features_with_region: DataFrame) -> DataFrame:
    """Per customer state over delivered orders: count, late count and mean calendar days."""
    delivered = features_with_region.filter(F.col("delivered_ts").isNotNull())
    return _delivery_measures(delivered, "customer_state")


def category_delay(state: DataFrame, events: DataFrame) -> DataFrame:
    """Per product category over delivered orders: count, late count and mean calendar days.

    An order's category is the first that its accepted ``events`` name; orders without one share the NULL row.
    """
    named = events.filter("product_category IS NOT NULL").groupBy("order_id").agg(
        F.min(F.struct("received_seq", "product_category")).alias("first")).select("order_id", "first.product_category")
    delivered = delivery_features(state).filter(F.col("delivered_ts").isNotNull())
    return _delivery_measures(delivered.join(named, "order_id", "left"), "product_category")


def seller_shipped_orders(state: DataFrame) -> DataFrame:
    """Orders handed to a carrier, per seller (NULL seller counted as '')."""
    return state.groupBy(F.coalesce(F.col("seller_id"), F.lit("")).alias("seller_id")).agg(
        F.count("order_delivered_carrier_date").alias("shipped_orders")
    )


def kpi_summary(state: DataFrame) -> DataFrame:
    """One dashboard row over live state.

    Counts by current status, the mean elapsed delivery days (fractional,
    seconds / 86400) and late deliveries. Empty input gives zeros and a NULL
    average.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    status = F.col("status")
    elapsed = F.when(purchase.isNotNull() & delivered.isNotNull(),
                     F.timestamp_diff("SECOND", purchase, delivered) / F.lit(86400.0))
    return state.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == "DELIVERED").alias("delivered_orders"),
        F.count_if(status == "SHIPPED").alias("shipped_orders"),
        F.count_if(status == "APPROVED").alias("approved_orders"),
        F.count_if(status == "CREATED").alias("created_orders"),
        F.avg(elapsed).alias("avg_delivery_days"),
        F.count_if(delivered.isNotNull() & estimated.isNotNull() & (delivered > estimated)).alias("late_deliveries"),
    )


def published_sellers(seller_report: DataFrame, limit: int = PUBLISHED_SELLERS) -> DataFrame:
    """The top sellers as published for the dashboard, NULL averages shown as 0.0."""
    top = seller_report.orderBy(
        F.col("late_deliveries").desc(), F.col("delivered_orders").desc(), F.col("seller_id").asc()
    ).limit(limit)
    return top.select(
        "seller_id", "delivered_orders", "late_deliveries",
        F.coalesce(F.col("avg_delivery_days"), F.lit(0.0)).alias("avg_delivery_days"),
    )


def seller_shipping_lag(state: DataFrame) -> DataFrame:
    """Per seller, orders handed to a carrier after approval times are known, and the mean hours in between."""
    hours = F.timestamp_diff("SECOND", F.col("order_approved_at"), F.col("order_delivered_carrier_date")) / F.lit(3600.0)
    both = state.filter(F.col("order_approved_at").isNotNull() & F.col("order_delivered_carrier_date").isNotNull())
    return both.groupBy(F.coalesce("seller_id", F.lit("")).alias("seller_id")).agg(
        F.count(F.lit(1)).alias("handed_over_orders"), F.avg(hours).alias("avg_shipping_hours"))


def overdue_orders(corrected_state: DataFrame, as_of: DataFrame) -> DataFrame:
    """Orders still undelivered past their estimate at the one time in ``as_of``, with the calendar days overdue."""
    late = corrected_state.join(F.broadcast(as_of.select(F.col("as_of"))), F.col("order_estimated_delivery_date") < F.col("as_of"))
    waiting = F.col("order_delivered_customer_date").isNull() & ~F.col("status").eqNullSafe("TERMINATED")
    return late.filter(waiting).select(
        "order_id", "seller_id", "customer_state", "status", "order_estimated_delivery_date", "order_delivered_carrier_date",
        F.datediff("as_of", "order_estimated_delivery_date").alias("days_overdue"))
