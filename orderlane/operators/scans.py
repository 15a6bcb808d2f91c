"""Running totals in a set order, also where one group, or the whole table, is too large for one task.

A window without a key runs in one task, and a window by key runs each key in one. Here the rows
are range-partitioned by key and order, so a large group is cut over partitions. Each piece is
scanned for itself. What came before a piece is known from one total for each earlier piece of its
group; only a partition's first group can have any, so there are at most two such totals for each
partition, and they are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How what came before a piece and what came before a row inside it add up.
COMBINED: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}
_ROW, _PART, _GROUP = "__row", "__part", "__group"


def running(df: DataFrame, keys: list[str], order: list[str], **totals: tuple[Callable, Column | str]) -> DataFrame:
    """Add to each row totals over the rows that come before it in its group, NULL before the first.

    ``keys`` name the group (none: the whole table) and ``order`` its total order, ascending with
    NULLs first. Each total is ``F.sum``, ``F.max`` or ``F.min`` with its column. The largest
    struct that leads with the order is the row before, so ``F.max`` also looks back one row.
    """
    from orderlane.sources.tables import checkpoint_root

    checkpoint_root(df.sparkSession)
    columns = df.columns
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumns({f"__in_{name}": F.col(c) if isinstance(c, str) else c for name, (_, c) in totals.items()})
            .repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
            .withColumn(_ROW, F.monotonically_increasing_id()).checkpoint(eager=True))
    # The lower 33 bits of monotonically_increasing_id() count rows within a partition.
    rows = rows.withColumn(_PART, F.shiftright(_ROW, 33)).withColumn(_GROUP, F.struct(*keys) if keys else F.struct(F.lit(0)))

    heads = F.broadcast(rows.groupBy(_PART).agg(F.min(_GROUP).alias("__head")).select("__head").distinct())
    pieces = rows.join(heads, F.col(_GROUP).eqNullSafe(F.col("__head")), "left_semi").groupBy(_GROUP, _PART).agg(
        *[f(f"__in_{name}").alias(f"__of_{name}") for name, (f, _) in totals.items()])
    earlier = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(F.col(_GROUP).alias("__piece"), F.col(_PART).alias("__piece_part"),
                            *[f(f"__of_{name}").over(earlier).alias(f"__of_{name}") for name, (f, _) in totals.items()])

    before = Window.partitionBy(_PART, *keys).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumns({name: f(f"__in_{name}").over(before) for name, (f, _) in totals.items()})
    joined = scanned.join(F.broadcast(carried), (F.col(_PART) == F.col("__piece_part")) & F.col(_GROUP).eqNullSafe(F.col("__piece")), "left")
    return joined.select(*columns, *[COMBINED[f](F.col(f"__of_{name}"), F.col(name)).alias(name) for name, (f, _) in totals.items()])
