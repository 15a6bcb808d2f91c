"""Versioned tables: replaced as a whole, never deleted, never seen half-written.

Each write puts a complete new version of every table under
``<folder>/<name>/version=<id>`` and then appends one row naming that
version to ``<folder>/versions``. Readers take the newest listed version,
so they see the old or the new tables, never a mix, and earlier versions
stay on storage until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_version() -> str:
    return f"v{int(time.time() * 1000):015d}{uuid.uuid4().hex[:8]}"


def publish(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write every table as a new version, then make that version current; returns its id."""
    version = new_version()
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        df.write.format(fmt).options(**(options or {})).save(f"{folder}/{name}/version={version}")
    marker = spark.createDataFrame([(version, sorted(tables))], "version string, tables array<string>")
    marker.write.mode("append").parquet(f"{folder}/versions")
    return version


def current_version(spark: SparkSession, folder: str) -> str | None:
    try:
        return spark.read.parquet(f"{folder}/versions").agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def read_published(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", schema=None,
                   options: dict | None = None) -> DataFrame:
    """The current version of a published table."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing published under {folder}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{folder}/{name}/version={version}")


def read_all_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Every published version of a table together, for tables whose versions only add rows; None before the first."""
    try:
        listed = spark.read.parquet(f"{folder}/versions").select("version").distinct().toArrow()["version"].to_pylist()
    except AnalysisException:
        return None
    return spark.read.parquet(*[f"{folder}/{name}/version={version}" for version in sorted(listed)])
