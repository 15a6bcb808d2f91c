"""Reports for planning: backlog by day, what lateness costs in reviews, better promises, and sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlane.functions.times import parse_time
from orderlane.operators.enrich import translate_categories
from orderlane.schemas import MONEY, TERMINAL_EXPORT_STATUSES

BACKLOG = ("open_orders", "awaiting_handover", "overdue")


def daily_backlog(corrected_state: DataFrame) -> DataFrame:
    """Per calendar day, orders open, waiting for the carrier, in transit and past their estimate at its end.

    Each order is open, waiting or overdue over one stretch of days. It adds one on the stretch's
    first day and takes one off on the day after its last, so a running sum over the calendar gives
    every day's figures however long orders stay open.
    """
    day = {c: F.to_date(t) for c, t in {"bought": "order_purchase_timestamp", "handed": "order_delivered_carrier_date",
                                        "done": "order_delivered_customer_date", "due": "order_estimated_delivery_date"}.items()}
    orders = corrected_state.filter("order_purchase_timestamp IS NOT NULL AND NOT status <=> 'TERMINATED'").select(*[c.alias(n) for n, c in day.items()])

    def steps(name: str, start: Column, end: Column) -> list[Column]:
        lasts = start.isNotNull() & (end.isNull() | (start < end))
        change = lambda at, n: F.when(lasts & at.isNotNull(), F.struct(at.alias("backlog_date"), *[F.lit(n if c == name else 0).alias(c) for c in BACKLOG]))
        return [change(start, 1), change(end, -1)]

    bought, handed, done, due = map(F.col, day)
    changes = orders.select(F.inline(F.filter(F.array(
        *steps("open_orders", bought, done), *steps("awaiting_handover", bought, F.least(handed, done)),
        *steps("overdue", F.when(due.isNotNull(), F.greatest(bought, due)), done)), lambda s: s.isNotNull())))
    days = orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).filter("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("backlog_date"))
    by_day = changes.groupBy("backlog_date").agg(*[F.sum(c).alias(c) for c in BACKLOG])
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    figures = days.join(by_day, "backlog_date", "left").select("backlog_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in BACKLOG])
    return figures.select("backlog_date", "open_orders", "awaiting_handover", (F.col("open_orders") - F.col("awaiting_handover")).alias("in_transit"), "overdue")


def delay_review_scores(state: DataFrame) -> DataFrame:
    """By days late against the estimate (negative: early), delivered orders, reviewed ones and their mean score."""
    late = F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")
    return state.filter("order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL").groupBy(late.alias("days_late")).agg(
        F.count("*").alias("delivered_orders"), F.count("review_score").alias("reviewed_orders"), F.avg("review_score").alias("avg_review_score"))


def delivery_promises(corrected_state: DataFrame, events: DataFrame, percent: int = 95) -> DataFrame:
    """Per route between states, the days promised and those within which ``percent`` % of orders were delivered.

    Orders are counted by route and whole days first; the exact percentile is read off the running
    count over those few rows. A seller's state is the first that the order's ``events`` name.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    bought, delivered, due = (F.col(f"order_{c}") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    sellers = events.filter("seller_state IS NOT NULL").groupBy("order_id").agg(F.min(F.struct("received_seq", "seller_state")).alias("first"))
    days = F.datediff(delivered, bought) + F.when(delivered > F.to_date(delivered).cast("timestamp_ntz"), 1).otherwise(0)
    route = ["seller_state", "customer_state"]
    counted = corrected_state.filter(bought.isNotNull() & delivered.isNotNull() & due.isNotNull()).join(sellers, "order_id", "left").select(
        F.col("first.seller_state"), "customer_state", days.alias("days"), (delivered > due).cast("int").alias("late"),
        F.datediff(due, bought).alias("promised")).groupBy(*route, "days").agg(
        F.count("*").alias("orders"), F.sum("late").alias("late"), F.sum("promised").alias("promised"))
    by_days = Window.partitionBy(*route).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counted.withColumns({"reached": F.sum("orders").over(by_days), "all": F.sum("orders").over(Window.partitionBy(*route))})
    return reached.groupBy(*route).agg(
        F.sum("orders").alias("delivered_orders"), F.sum("late").alias("late_deliveries"), (F.sum("promised") / F.sum("orders")).alias("promised_days"),
        F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, F.col("days"))).alias("needed_days"))


def sales_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Monthly orders, items, revenue and freight, alone and by customer state, product category and both.

    Repeated export rows count once. Lines are summed by order and category before the four levels
    are formed, so the rows that are grouped four times are few.
    """
    bought = parse_time(F.col("order_purchase_timestamp"))
    orders = tables["shop_orders"].filter(bought.isNotNull() & ~F.coalesce("order_status", F.lit("")).isin(*TERMINAL_EXPORT_STATUSES)).select(
        "order_id", "customer_id", F.to_date(F.trunc(bought, "month")).alias("month")).dropDuplicates(["order_id"])
    buyers = tables["buyers"].select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    products = translate_categories(tables["products"], tables["category_names"], corrected=True).select(
        "product_id", F.col("product_category_english").alias("product_category")).dropDuplicates(["product_id"])
    sums = ("items", "revenue", "freight")
    lines = tables["order_lines"].dropDuplicates(["order_id", "order_item_id"]).join(products, "product_id", "left").groupBy("order_id", "product_category").agg(
        F.count("*").alias("items"), F.sum(F.col("price").cast(MONEY)).alias("revenue"), F.sum(F.col("freight_value").cast(MONEY)).alias("freight"))
    sold = lines.join(orders, "order_id").join(buyers, "customer_id", "left")
    levels = {0: "state_category", 1: "state", 2: "category", 3: "month"}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.grouping_id().cast("int"))
    month, state, category = map(F.col, ("month", "customer_state", "product_category"))
    return sold.groupingSets([[month], [month, state], [month, category], [month, state, category]], month, state, category).agg(
        level.alias("level"), F.countDistinct("order_id").alias("orders"), *[F.sum(c).alias(c) for c in sums]).select(
        "level", "month", "customer_state", "product_category", "orders", "items", F.col("revenue").cast(MONEY), F.col("freight").cast(MONEY))
