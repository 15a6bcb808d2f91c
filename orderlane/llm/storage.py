"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.sources.tables import table_path, work_folder

ROW = "__row"
BATCH_ROWS = 1000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on one executor."""
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored with a row number of its own in ``__row``, so that repeated or null ids stay apart."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), label)


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder`` whose rows may be long texts.

    Sets the session to hand at most ``BATCH_ROWS`` rows at a time to Python, as ten thousand whole
    documents would take a worker hundreds of megabytes.
    """
    small_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
