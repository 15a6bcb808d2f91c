"""Streaming jobs over the ``event_messages`` table, read file by file as it is stored.

Each job takes what is there, stops, and returns its table. Run again with the same ``out``
folder, it goes on from its checkpoint with the files that have come since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.operators.histories import alerts_of
from orderlane.operators.upserts import states_of, timelines_of, upsert_orders
from orderlane.operators.validate import accepted_messages
from orderlane.sources.messages import read_event_messages
from orderlane.sources.published import read_published
from orderlane.sources.tables import work_folder
from orderlane.streaming import consume
from orderlane.streaming.consume import drain, message_stream
from orderlane.streaming.refresh import DEFAULT_INTERVAL_SECONDS, ReportRefresher


def stream_event_log(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Every message exactly once with the number of the batch that delivered it."""
    out = out or work_folder(spark, "stream-event-log")
    drain(consume.start_delivery_log(message_stream(spark, folder, files_per_batch), out))
    return consume.read_delivery_log(spark, out)


def _follow(spark: SparkSession, folder: str, out: str, name: str, derive: Callable[[DataFrame], DataFrame],
            on_commit=None) -> DataFrame:
    drain(consume.start_store(message_stream(spark, folder), out))
    drain(consume.start_orders(spark, out, name, derive, on_commit))
    return read_published(spark, f"{out}/{name}", name).drop("version")


def ingest_order_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages consumed into feed and quarantine, and an order state that is updated order by order."""
    return _follow(spark, folder, out or work_folder(spark, "ingest-state"), "order_state", states_of)


def ingest_order_timeline(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages consumed into feed and quarantine, and one timeline per order."""
    return _follow(spark, folder, out or work_folder(spark, "ingest-timeline"), "order_timeline", timelines_of)


def delivery_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hand-offs that missed the seller's deadline and deliveries that missed their estimate, once per order."""
    return _follow(spark, folder, out or work_folder(spark, "delivery-alerts"), "delivery_alerts", alerts_of)


def fan_out_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What two consumers of one source received, each with its own progress."""
    out = out or work_folder(spark, "fan-out")
    consumers = ("state", "timeline")
    drain(*[consume.start_inbox(message_stream(spark, folder), out, name) for name in consumers])
    state, timeline = (spark.read.schema("received_seq bigint, event_id string").parquet(f"{out}/{name}").withColumn("consumer", F.lit(name))
                       for name in consumers)
    return state.unionByName(timeline).groupBy("consumer").agg(
        F.count(F.lit(1)).alias("messages_received"), F.countDistinct("event_id").alias("distinct_events"))


def refresh_reports(spark: SparkSession, folder: str, interval_seconds: float = DEFAULT_INTERVAL_SECONDS, out: str | None = None) -> DataFrame:
    """Reports refreshed from the committed order state while it follows the stream; returns the last daily table."""
    out = out or work_folder(spark, "refresh-reports")
    refresher = ReportRefresher(out, interval_seconds)
    refresher.finish(_follow(spark, folder, out, "order_state", states_of, refresher))
    return read_published(spark, f"{out}/published", "daily_kpi").drop("version")


def merge_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Merge a batch of messages into the order state under ``folder``; return the state.

    Merging the same messages again changes nothing, as each event counts by its first copy.
    """
    new = accepted_messages(messages)
    new.write.mode("append").parquet(f"{folder}/feed")
    return upsert_orders(new.sparkSession.read.schema(new.schema).parquet(f"{folder}/feed"), new, states_of, f"{folder}/order_state", "order_state")


def upsert_order_state(spark: SparkSession, folder: str, split_seq: int | None = None) -> DataFrame:
    """The order state of the messages up to ``split_seq`` (default: about half), with the later ones merged in."""
    messages = read_event_messages(spark, folder)
    if split_seq is None:
        split_seq = messages.agg(F.percentile_approx("received_seq", 0.5)).first()[0] or 0
    out = work_folder(spark, "upsert-state")
    merge_messages(messages.filter(F.col("received_seq") <= split_seq), out)
    return merge_messages(messages.filter(F.col("received_seq") > split_seq), out)
