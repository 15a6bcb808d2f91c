"""Health of the incoming message feed: rejects and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.operators.validate import check_messages


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason, with the first and last arrival number seen."""
    return (
        check_messages(messages)
        .filter(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(
            F.count(F.lit(1)).alias("rejected_messages"),
            F.min("received_seq").alias("first_received_seq"),
            F.max("received_seq").alias("last_received_seq"),
        )
    )


def arrival_health(messages: DataFrame) -> DataFrame:
    """Per arrival day (session time zone): messages, rejects, redeliveries and new events.

    A new event is the first accepted copy of an event id, a redelivery any
    later accepted copy. Both counts come from aggregates that reduce before
    their shuffles, so an event redelivered very often costs no more than one
    delivered once; only the per-day rows are joined.
    """
    checked = check_messages(messages).select(
        "received_seq", "event_id", "reject_reason", F.to_date("received_at").alias("arrival_date")
    )
    accepted = F.col("reject_reason").isNull()
    per_day = checked.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(accepted).alias("__accepted"),
    )
    first_days = (
        checked.filter(accepted)
        .groupBy("event_id")
        .agg(F.min_by("arrival_date", "received_seq").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("new_events"))
    )
    joined = per_day.join(first_days, "arrival_date", "left")
    new = F.coalesce(F.col("new_events"), F.lit(0))
    return joined.select(
        "arrival_date", "messages", "rejected",
        (F.col("__accepted") - new).alias("redeliveries"),
        new.alias("new_events"),
    )
