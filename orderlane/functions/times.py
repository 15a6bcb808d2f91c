"""Strict parsing of zone-less business times.

A valid time is text ``yyyy-MM-dd HH:mm:ss`` that names a real calendar date
and time. Blank text, junk and impossible dates such as ``2018-02-30`` are
invalid and parse to NULL instead of failing the job, which matters under ANSI
mode where a plain cast raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a valid time; \z anchors the true end of the text.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time_text(c: Column | str) -> Column:
    """True when the text has the exact ``yyyy-MM-dd HH:mm:ss`` shape and names a real time."""
    return parse_time(c).isNotNull()


def parse_time(c: Column | str) -> Column:
    """Parse text into TIMESTAMP_NTZ, NULL when it is not a valid time.

    The shape check rejects what the lenient cast would accept (single-digit
    fields, surrounding blanks, a date alone); ``try_cast`` then rejects
    impossible calendar values.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), c.try_cast("timestamp_ntz"))
