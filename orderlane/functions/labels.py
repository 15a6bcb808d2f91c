"""Readable labels for event types and statuses, as the dashboard shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_label(value: Column | str) -> Column:
    """``SHIPPED_TO_CARRIER`` -> ``Shipped To Carrier``.

    The value is lower-cased and split on ``_``; each piece gets an upper-case
    first character and the pieces are joined with single spaces, so doubled
    underscores give doubled spaces. NULL or empty gives ``''``.
    """
    value = F.col(value) if isinstance(value, str) else value
    pieces = F.split(F.lower(value), "_", -1)
    label = F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        " ",
    )
    return F.when(value.isNull() | (value == ""), F.lit("")).otherwise(label)


def display_average(value: Column | str) -> Column:
    """An average as the dashboard shows it: one decimal place."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value, 1)


def display_count(value: Column | str) -> Column:
    """A count as the dashboard shows it: a missing count is 0."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value, F.lit(0))
