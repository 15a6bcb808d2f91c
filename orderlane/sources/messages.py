"""Received event messages and the built event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlane.schemas import EVENT_LOG_SCHEMA, MESSAGE_SCHEMA
from orderlane.sources.tables import read_table


def read_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``event_messages`` table with its declared schema; fails when absent.

    Every message carries JSON text to check and parse, so a table stored in
    very few row groups is spread over more tasks first.
    """
    return read_table(spark, folder, "event_messages", MESSAGE_SCHEMA, spread_small=True)


LOG_TABLE = "event_log"
# Quoted line breaks keep a CSV file from being split, so one task reads it whole: about 64 MB of events.
CSV_FILE_ROWS = 100_000


def read_event_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored five-column event log with its declared schema; fails when absent.

    A log saved by :func:`write_event_log` is read at its current version; any
    other folder is read as it is.
    """
    from orderlane.sources.published import current_version, read_published
    from orderlane.sources.tables import conform

    if fmt == "parquet":
        if current_version(spark, path) is not None:
            return conform(read_published(spark, path, LOG_TABLE), EVENT_LOG_SCHEMA)
        return conform(spark.read.parquet(path), EVENT_LOG_SCHEMA)
    from orderlane.sources.export_csv import CSV_ROUND_TRIP_OPTIONS

    opts = dict(CSV_ROUND_TRIP_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    if current_version(spark, path) is not None:
        return read_published(spark, path, LOG_TABLE, "csv", EVENT_LOG_SCHEMA, opts)
    return spark.read.options(**opts).schema(EVENT_LOG_SCHEMA).csv(path)


def write_event_log(log: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save the log's five envelope columns as a new version that replaces the earlier copy.

    Parquet keeps times to the microsecond and text byte for byte. The CSV
    form quotes values that hold quotes or newlines and writes times as
    ``yyyy-MM-dd HH:mm:ss``. Returns the version id.
    """
    from orderlane.sources.published import publish

    out = log.select(*[f.name for f in EVENT_LOG_SCHEMA.fields])
    if fmt == "parquet":
        return publish({LOG_TABLE: out}, path)
    from orderlane.sources.export_csv import CSV_WRITE_OPTIONS

    return publish({LOG_TABLE: out}, path, "csv", dict(CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS))
