"""How orders and reports changed as messages arrived: alerts, status runs, lateness, restatements.

Each of these needs the rows before a row. They read them as running totals over range partitions
(see ``operators.scans``), so an order that holds a tenth of all messages, or the whole table, is
scanned in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlane.functions.status import event_status
from orderlane.functions.times import parse_time
from orderlane.operators.reports import delivery_features
from orderlane.operators.scans import running
from orderlane.operators.validate import accepted_messages, decode_payload, first_copies
from orderlane.schemas import DELIVERED_TO_CUSTOMER, ORDER_CREATED, SELLER_SHIPPING_DEADLINE_SET, SHIPPED_TO_CARRIER

ALLOWED_LATENESS_SECONDS = 24 * 3600
REPORT_FIGURES = ("orders_created", "orders_delivered", "late_deliveries")
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def delivery_alerts(events: DataFrame) -> DataFrame:
    """The first moment at which an order's hand-off missed its deadline, or its delivery its estimate.

    ``events`` are accepted first copies.
    """
    return alerts_of(decode_payload(events, fields=("estimated_delivery_date",), checked=True))


def alerts_of(events: DataFrame) -> DataFrame:
    """The delivery alerts of accepted first copies with decoded payloads.

    After each event the order's state has the last deadline,
    hand-off and delivery time so far and the first estimate; the first event after which a time
    lies past its limit raises the alert, and later changes leave it as it is. Events that bring none
    of these times change nothing and are left out of the scan.
    """
    seq = F.col("received_seq")

    def at(kind: str) -> Column:
        return F.when(F.col("event_type") == kind, F.struct(seq, F.col("event_time").alias("t")))

    own = events.select(
        "order_id", "received_seq", at(SELLER_SHIPPING_DEADLINE_SET).alias("deadline"), at(SHIPPED_TO_CARRIER).alias("handover"),
        at(DELIVERED_TO_CUSTOMER).alias("delivery"),
        F.when(F.col("estimated_delivery_date").isNotNull(), F.struct(seq, F.col("estimated_delivery_date").alias("t"))).alias("estimate")).filter(
        F.coalesce("deadline", "handover", "delivery", "estimate").isNotNull())
    last = {name: (F.max, name) for name in ("deadline", "handover", "delivery")}
    known = running(own, ["order_id"], ["received_seq"], **{f"past_{k}": v for k, v in last.items()}, past_estimate=(F.min, "estimate"))
    now = {name: F.greatest(name, f"past_{name}")["t"] for name in last} | {"estimate": F.least("estimate", "past_estimate")["t"]}

    def alert(name: str, due: Column, happened: Column) -> Column:
        return F.when(happened > due, F.struct(F.lit(name).alias("alert"), F.struct(seq, due.alias("due_at"), happened.alias("happened_at")).alias("first")))

    raised = F.filter(F.array(alert("late_handover", now["deadline"], now["handover"]), alert("late_delivery", now["estimate"], now["delivery"])),
                      lambda a: a.isNotNull())
    return known.select("order_id", F.inline(raised)).groupBy("order_id", "alert").agg(F.min("first").alias("first")).select(
        "order_id", "alert", "first.*")


def order_status_history(events: DataFrame) -> DataFrame:
    """One row per run of equal status of an order, in arrival order, with the number of its events.

    Only events that change the status are numbered. A run's size is the difference of two running
    counts, and its end is the start of the run with the next number.
    """
    statuses = events.select("order_id", "received_seq", "event_time", event_status(F.col("event_type")).alias("status"))
    seen = running(statuses, ["order_id"], ["received_seq"], last=(F.max, F.struct("received_seq", "status")), passed=(F.sum, F.lit(1)))
    changes = seen.filter(F.col("last").isNull() | (F.col("last.status") != F.col("status"))).drop("last")
    runs = running(changes, ["order_id"], ["received_seq"], earlier=(F.sum, F.lit(1))).select(
        "order_id", (F.coalesce("earlier", F.lit(0)) + 1).cast("bigint").alias("change_no"), "status",
        F.col("received_seq").alias("first_seq"), F.col("event_time").alias("valid_from"), F.coalesce("passed", F.lit(0)).alias("passed"))
    following = runs.select("order_id", (F.col("change_no") - 1).alias("change_no"), F.col("valid_from").alias("valid_to"), F.col("passed").alias("until"))
    totals = statuses.groupBy("order_id").agg(F.count("*").alias("total"))
    return runs.join(following, ["order_id", "change_no"], "left").join(totals, "order_id").select(
        "order_id", "change_no", "status", "first_seq", "valid_from", "valid_to",
        (F.coalesce("until", "total") - F.col("passed")).cast("bigint").alias("event_count"))


def late_arrivals(messages: DataFrame, allowed_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Per event type, messages that arrive more than ``allowed_seconds`` behind the newest event time before them."""
    timed = messages.select("received_seq", "event_type", parse_time(F.col("event_time")).alias("t")).filter("t IS NOT NULL")
    behind = F.timestamp_diff("SECOND", F.col("t"), F.col("newest"))
    late = F.when(behind > allowed_seconds, behind)
    return running(timed, [], ["received_seq"], newest=(F.max, "t")).groupBy("event_type").agg(
        F.count("*").alias("messages"), F.count(late).alias("late_messages"), F.max(late).alias("max_lateness_seconds"))


def report_restatements(messages: DataFrame) -> DataFrame:
    """A report day's figures for every arrival day whose messages changed them.

    Events are folded by order and arrival day, then over the days of each order: however many
    messages an order has, that is one row for each day. Each day on which an order's creation or
    delivery moved takes its old entries off the report and puts the new ones on, and running sums
    of these changes are the report as of each day.
    """
    days = running(messages.select("received_seq", F.to_date("received_at").alias("day")), [], ["received_seq"], newest=(F.max, "day")).select(
        "received_seq", F.greatest("day", "newest").alias("arrival_day"))
    events = decode_payload(first_copies(accepted_messages(messages)), fields=("estimated_delivery_date",), checked=True).join(days, "received_seq")
    seq, time, estimate = F.col("received_seq"), F.col("event_time"), F.col("estimated_delivery_date")
    folded = events.groupBy("order_id", "arrival_day").agg(
        F.min(F.struct(seq, "event_type", time)).alias("first"),
        F.max(F.when(F.col("event_type") == DELIVERED_TO_CUSTOMER, F.struct(seq, time))).alias("delivered"),
        F.min(F.when(estimate.isNotNull(), F.struct(seq, estimate))).alias("estimated"))
    by_day = Window.partitionBy("order_id").orderBy("arrival_day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = folded.select("order_id", "arrival_day", F.min("first").over(so_far).alias("first"), F.max("delivered").over(so_far).alias("delivered"),
                          F.min("estimated").over(so_far).alias("estimated"))
    state = known.select(
        "order_id", "arrival_day", F.lit(None).cast("string").alias("seller_id"),
        F.when(F.col("first.event_type") == ORDER_CREATED, F.col("first.event_time")).alias("order_purchase_timestamp"),
        F.col("delivered.event_time").alias("order_delivered_customer_date"),
        F.col("estimated.estimated_delivery_date").alias("order_estimated_delivery_date"))
    entry = F.struct("created_date", "delivered_date", "is_late")
    moved = delivery_features(state, extra=("arrival_day",)).select("arrival_day", entry.alias("now"), F.lag(entry).over(by_day).alias("before"))

    def figures(day: Column, created: Column | int, delivered: Column | int, late: Column | int) -> Column:
        values = zip(REPORT_FIGURES, (created, delivered, late))
        return F.struct(day.alias("event_date"), *[(v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(name) for name, v in values])

    entries = F.array(figures(F.col("now.created_date"), 1, 0, 0), figures(F.col("now.delivered_date"), 0, 1, F.col("now.is_late")),
                      figures(F.col("before.created_date"), -1, 0, 0), figures(F.col("before.delivered_date"), 0, -1, -F.col("before.is_late")))
    changes = moved.filter(~F.col("now").eqNullSafe(F.col("before"))).select("arrival_day", F.inline(entries)).filter("event_date IS NOT NULL").groupBy(
        "event_date", "arrival_day").agg(*[F.sum(name).alias(name) for name in REPORT_FIGURES])
    as_of = Window.partitionBy("event_date").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.filter(" OR ".join(f"{name} != 0" for name in REPORT_FIGURES)).select(
        "event_date", "arrival_day", *[F.sum(name).over(as_of).alias(name) for name in REPORT_FIGURES])


def lifecycle_stage_times(state: DataFrame) -> DataFrame:
    """Per purchase month and stage, the orders that got through it and their median and 90th-percentile hours.

    Percentiles are exact: equal durations are counted, and a running count in order of duration
    tells where half and nine tenths of the orders are reached, so no month is held in memory.
    """
    created = state.filter("order_purchase_timestamp IS NOT NULL")
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.timestamp_diff("SECOND", F.col(a), F.col(b)).alias("seconds"))
                       for name, (a, b) in STAGES.items()])
    counted = created.select(F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("purchase_month"), F.inline(stages)).groupBy(
        "purchase_month", "stage", "seconds").agg(F.count("*").alias("orders")).checkpoint()
    sizes = counted.groupBy("purchase_month", "stage").agg(
        F.sum("orders").alias("orders_created"), F.coalesce(F.sum(F.when(F.col("seconds").isNotNull(), F.col("orders"))), F.lit(0)).alias("orders_timed"))
    ranked = running(counted.filter("seconds IS NOT NULL"), ["purchase_month", "stage"], ["seconds"], before=(F.sum, "orders"))
    reached = F.coalesce("before", F.lit(0)) + F.col("orders")

    def least_hours(percent: int) -> Column:
        return F.min(F.when(reached * 100 >= F.col("orders_timed") * percent, F.col("seconds"))) / F.lit(3600.0)

    times = ranked.join(sizes, ["purchase_month", "stage"]).groupBy("purchase_month", "stage").agg(
        least_hours(50).alias("median_hours"), least_hours(90).alias("p90_hours"))
    return sizes.join(times, ["purchase_month", "stage"], "left")
