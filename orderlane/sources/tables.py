"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlane.schemas import EXPORT_SCHEMAS, EXPORT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Extra columns are ignored; a missing column fails analysis right away.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


# Inputs with at most this many splits count as small enough to spread.
SMALL_INPUT_SPLITS = 4


def spread(df: DataFrame) -> DataFrame:
    """Spread a small table that its files cannot split over a few more tasks.

    A table stored as one or a few row groups is read by as many tasks, which
    leaves the parsing of every message to one or two cores. Such an input is
    repartitioned round-robin into at most eight times as many partitions (and
    no more than there are task slots). Inputs with more splits than
    ``SMALL_INPUT_SPLITS`` are left as they are, so large tables never pay an
    extra shuffle.
    """
    splits = df.rdd.getNumPartitions()
    slots = df.sparkSession.sparkContext.defaultParallelism
    if splits <= SMALL_INPUT_SPLITS and splits < slots:
        return df.repartition(min(slots, 8 * splits))
    return df


def read_table(spark: SparkSession, folder: str, name: str, schema=None, spread_small: bool = False) -> DataFrame:
    """Read one table. Listing the files happens now, so a missing table fails at once.

    ``spread_small`` spreads a table whose files offer very few splits (see
    :func:`spread`); worth it where each row is costly to parse.
    """
    df = spark.read.parquet(table_path(folder, name))
    df = conform(df, schema) if schema is not None else df
    return spread(df) if spread_small else df


def read_export_tables(spark: SparkSession, folder: str, names=EXPORT_TABLES) -> dict[str, DataFrame]:
    """Read the export tables into their declared schemas.

    Every table is opened before anything is returned, so a missing one fails
    the job before any output is written.
    """
    return {name: read_table(spark, folder, name, EXPORT_SCHEMAS[name]) for name in names}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which on a cluster names shared storage.

    It is read from the context or from ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session without one is an error, because a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlane-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's outputs under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/orderlane/{job}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` and read it back, so that its true size is known when the next join is planned."""
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks, all at once or not at all; return the table."""
    spark = df.sparkSession
    try:
        df = df.join(spark.read.parquet(path).select(key), key, "left_anti").select(*df.columns)
    except AnalysisException:  # the first run makes the table
        pass
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
