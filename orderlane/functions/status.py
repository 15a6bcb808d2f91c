"""Order status derived from event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlane.schemas import FALLBACK_STATUS, STATUS_BY_EVENT, STATUS_RANKING


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_status(event_type: Column | str) -> Column:
    """Status an event sets: an exact, case-sensitive match on the type.

    Review events, unknown types, other spellings and NULL all give
    ``EVENT_RECEIVED``.
    """
    event_type = _col(event_type)
    expr = None
    for etype, status in STATUS_BY_EVENT.items():
        expr = (F.when(event_type == etype, status) if expr is None
                else expr.when(event_type == etype, status))
    return expr.otherwise(FALLBACK_STATUS)


def status_rank(status: Column | str) -> Column:
    """Position of a status in the ranking, 0 for EVENT_RECEIVED upwards."""
    status = _col(status)
    return (F.array_position(F.array(*[F.lit(s) for s in STATUS_RANKING]), status) - 1).cast("int")


def status_from_rank(rank: Column | str) -> Column:
    """Inverse of :func:`status_rank`."""
    rank = _col(rank)
    return F.element_at(F.array(*[F.lit(s) for s in STATUS_RANKING]), rank + 1)
