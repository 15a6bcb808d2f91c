"""Per-order summaries of payments and lines, reduced before any join so that
joining them to orders cannot fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.functions.times import parse_time
from orderlane.schemas import MONEY


def money(c):
    """A double amount as DECIMAL(18,2), rounded half up."""
    return F.round(c.cast("decimal(38,10)"), 2).cast(MONEY)


def money_sum(c):
    """Sum of amounts, rounded once to two decimals; 0 when every value is NULL."""
    return F.coalesce(F.round(F.sum(c.cast("decimal(38,10)")), 2), F.lit(0)).cast(MONEY)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: total paid, sorted distinct types joined by ',', and the largest instalment count."""
    types = F.sort_array(F.collect_set("payment_type"))
    return payments.groupBy("order_id").agg(
        money_sum(F.col("payment_value")).alias("payment_value"),
        F.when(F.size(types) > 0, F.array_join(types, ",")).alias("payment_type"),
        F.max("payment_installments").cast("int").alias("payment_installments"),
    )


def item_summary(lines: DataFrame) -> DataFrame:
    """Per order: first seller and product, earliest valid deadline, line count and totals.

    Seller and product are taken independently from the lowest-numbered line
    where each is present. Repeated lines count again.
    """
    first_of = lambda c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("order_item_id")))
    return lines.groupBy("order_id").agg(
        first_of("seller_id").alias("seller_id"),
        first_of("product_id").alias("product_id"),
        F.min(parse_time(F.col("shipping_limit_date"))).alias("shipping_limit_date"),
        F.count("order_item_id").alias("item_count"),
        money_sum(F.col("price")).alias("total_price"),
        money_sum(F.col("freight_value")).alias("total_freight"),
    )
