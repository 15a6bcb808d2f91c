"""Consumers of order-event messages as streams.

Messages are checked once and appended to a stored table by Spark's own file sink, which writes
every row exactly once over retries and restarts: accepted ones make up the live feed, with
redeliveries, and the others the quarantine. Tables keyed by order (states, timelines, alerts)
follow that table with a progress of their own and update the orders that new messages concern.

An update of such a table reads the stored feed and writes the table anew, however little is new.
It therefore takes in everything stored since the last one: a backlog costs one update instead of
one for every few files, and a running job catches up in fewer, larger steps when it falls behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlane.operators.upserts import upsert_orders
from orderlane.operators.validate import check_messages
from orderlane.schemas import MESSAGE_SCHEMA

STORED = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA.fields),
                    "event_time_ts timestamp_ntz, reject_reason string, consumed_at timestamp, kept_in string"])
FEED_COLUMNS = ("received_seq", "event_id", "event_time", "event_type", "order_id", "payload_json", "consumed_at")


def message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, batch_bytes: int = 512 << 20) -> DataFrame:
    """The stored messages of ``folder`` as a stream with their declared schema.

    A batch holds files of about ``batch_bytes`` together, enough to keep many tasks busy, or
    ``files_per_batch`` files where that is given.
    """
    bound = ("maxBytesPerTrigger", batch_bytes) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(MESSAGE_SCHEMA).option(*bound).parquet(f"{folder}/event_messages*.parquet")


def drain(*queries: StreamingQuery) -> None:
    """Wait until queries that take what is available now have taken it; a failed one raises its error."""
    for query in queries:
        query.awaitTermination()


def start_store(stream: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message to the stored table, accepted ones as ``feed`` and others as ``quarantine``."""
    kept_in = F.when(F.col("reject_reason").isNull(), "feed").otherwise("quarantine")
    return (check_messages(stream).withColumns({"consumed_at": F.current_timestamp(), "kept_in": kept_in})
            .writeStream.format("parquet").partitionBy("kept_in").option("checkpointLocation", f"{folder}/progress/store")
            .trigger(**(trigger or {"availableNow": True})).start(f"{folder}/messages"))


def _feed(stored: DataFrame) -> DataFrame:
    return stored.filter("kept_in = 'feed'").withColumn("event_time", F.col("event_time_ts")).select(*FEED_COLUMNS)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted message, redeliveries kept, with the time it was stored."""
    return _feed(spark.read.schema(STORED).parquet(f"{folder}/messages"))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected message as received, with its reason."""
    return spark.read.schema(STORED).parquet(f"{folder}/messages").filter("kept_in = 'quarantine'").drop("kept_in", "event_time_ts")


def start_orders(spark: SparkSession, folder: str, name: str, derive: Callable[[DataFrame], DataFrame],
                 on_commit: Callable[[DataFrame], None] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table ``name``, which ``derive`` makes of an order's events, up to date with the stored feed.

    ``on_commit`` gets the table after each update, once its new version is current.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        table = upsert_orders(read_feed(batch.sparkSession, folder), batch, derive, f"{folder}/{name}", name)
        if on_commit is not None:
            on_commit(table)

    stored = spark.readStream.schema(STORED).parquet(f"{folder}/messages")
    return (_feed(stored).writeStream.option("checkpointLocation", f"{folder}/progress/{name}").foreachBatch(update)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_inbox(stream: DataFrame, folder: str, consumer: str, trigger: dict | None = None) -> StreamingQuery:
    """One consumer's own copy of the accepted messages, with its own progress."""
    accepted = check_messages(stream).filter("reject_reason IS NULL").select("received_seq", "event_id")
    return (accepted.writeStream.format("parquet").option("checkpointLocation", f"{folder}/progress/{consumer}")
            .trigger(**(trigger or {"availableNow": True})).start(f"{folder}/{consumer}"))


def start_delivery_log(stream: DataFrame, folder: str) -> StreamingQuery:
    """Append every message with the number of the batch that delivered it.

    A batch that is tried again is written again under another attempt; only attempts that were
    recorded as complete count, and one of each batch (see :func:`read_delivery_log`).
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}).write.mode("append").parquet(f"{folder}/delivered")
        complete = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).select(F.col("id").alias("batch_id"), F.lit(attempt).alias("attempt"))
        complete.write.mode("append").parquet(f"{folder}/attempts")

    return stream.writeStream.option("checkpointLocation", f"{folder}/progress/delivered").foreachBatch(deliver).trigger(availableNow=True).start()


def read_delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    complete = spark.read.parquet(f"{folder}/attempts").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{folder}/delivered").join(complete, ["batch_id", "attempt"], "left_semi").select(*MESSAGE_SCHEMA.fieldNames(), "batch_id")
