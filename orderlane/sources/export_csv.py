"""Headed CSV exports of the eight source tables.

Exports may carry a byte-order mark, quoted newlines, doubled quotes and
extra columns. Columns are selected by header name and cast to the declared
types; text is kept exactly, with no trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlane.schemas import EXPORT_SCHEMAS, EXPORT_TABLES
from orderlane.sources.tables import conform

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "inferSchema": "false",
}

# Reading back files written with CSV_WRITE_OPTIONS: an unquoted empty field is NULL and a
# quoted empty field ("") is the empty string, so both survive the round trip.
CSV_ROUND_TRIP_OPTIONS = dict(CSV_READ_OPTIONS, nullValue="\u0000", emptyValue="")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def read_export_csv(spark: SparkSession, folder: str, names=EXPORT_TABLES) -> dict[str, DataFrame]:
    """Read ``<folder>/<name>.csv`` for each table, failing before any output if one is missing.

    Every file is read as text and then conformed, so files whose header
    order differs or that carry extra columns read the same.
    """
    frames = {}
    for name in names:
        raw = spark.read.options(**CSV_ROUND_TRIP_OPTIONS).csv(csv_path(folder, name))
        frames[name] = conform(raw, EXPORT_SCHEMAS[name])
    return frames


def write_export_csv(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as a headed CSV export into a folder that does not exist yet."""
    for name, df in tables.items():
        df.write.options(**CSV_WRITE_OPTIONS).csv(csv_path(folder, name))
