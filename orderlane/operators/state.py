"""Order state, milestones, timelines, archive and live feed from received messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.operators.fold import fold_events
from orderlane.operators.ordering import attach_positions
from orderlane.operators.validate import accepted_events, accepted_messages, first_copies


def order_state(messages: DataFrame, corrected: bool = False) -> DataFrame:
    """One current-state row per order, folded in arrival (``received_seq``) order."""
    return fold_events(accepted_events(messages), F.col("received_seq"), corrected=corrected)


def order_milestones(messages: DataFrame) -> DataFrame:
    """Times of the last-arriving approval, deadline, carrier and delivery event per order."""
    return order_state(messages).select(
        "order_id", "order_approved_at", "shipping_limit_date",
        "order_delivered_carrier_date", "order_delivered_customer_date",
    )


def order_payment_review(messages: DataFrame) -> DataFrame:
    """Payment from the last approval and score from the last review; NULLs overwrite."""
    return order_state(messages).select("order_id", "payment_type", "payment_value", "review_score")


def state_after_prefix(messages: DataFrame, n: int = 1000) -> DataFrame:
    """Order state as it stood after the first ``n`` messages by arrival (0 means all)."""
    if n < 0:
        raise ValueError("n must not be negative")
    if n == 0:
        return order_state(messages)
    first = attach_positions(messages.select("received_seq"), [F.col("received_seq")]).filter(F.col("position") <= n)
    cutoff = first.agg(F.max("received_seq").alias("__cut"))
    return order_state(messages.join(F.broadcast(cutoff), F.col("received_seq") <= F.col("__cut")).drop("__cut"))


def timeline_entries(first: DataFrame) -> DataFrame:
    """Long form of the timelines: one row per accepted, de-duplicated event."""
    return first.select(
        "order_id",
        F.struct(
            F.col("event_id"), F.col("event_time"), F.col("event_type"),
            F.col("received_seq"), F.col("payload_json"),
        ).alias("event"),
    )


def timelines_from_entries(entries: DataFrame) -> DataFrame:
    """Per order, its events in arrival order with the last event's time and type.

    ``collect_list`` aggregates partially before the shuffle; the final list of
    an order is built in the task that owns that order.
    """
    keyed = F.struct(F.col("event.received_seq").alias("k"), F.col("event").alias("e"))
    return (
        entries.groupBy("order_id")
        .agg(F.sort_array(F.collect_list(keyed)).alias("__events"),
             F.max(F.struct(F.col("event.received_seq"), F.col("event.event_time"),
                            F.col("event.event_type"))).alias("__last"))
        .select(
            "order_id",
            F.transform("__events", lambda x: x["e"]).alias("events"),
            F.col("__last.event_time").alias("last_event_time"),
            F.col("__last.event_type").alias("last_event_type"),
        )
    )


def order_timeline(messages: DataFrame) -> DataFrame:
    """One timeline row per order: each accepted event once, ordered by arrival."""
    return timelines_from_entries(timeline_entries(first_copies(accepted_messages(messages))))


def event_archive(messages: DataFrame) -> DataFrame:
    """Each accepted event once, the first copy to arrive winning."""
    return first_copies(accepted_messages(messages)).select(
        "event_id", "received_seq", "event_time", "event_type", "order_id", "payload_json",
        F.current_timestamp().alias("consumed_at"),
    )


def event_feed(messages: DataFrame) -> DataFrame:
    """Every accepted message, redeliveries kept, with the time it was consumed."""
    return accepted_messages(messages).select(
        "received_seq", "event_id", "event_time", "event_type", "order_id", "payload_json",
        F.current_timestamp().alias("consumed_at"),
    )
