"""Global positions in a total order, computed without a single-partition window.

A window with no partition key runs in one task, which does not survive a
large table. Instead the rows are range-partitioned by the sort key, sorted
within each partition and numbered locally; the partition layout is then
fixed by a reliable checkpoint, so every later read sees the same partitions.
A per-partition count (one row per partition) gives the offsets, which are
broadcast back. The broadcast table has exactly as many rows as there are
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The lower 33 bits of monotonically_increasing_id() count rows within a partition.
_LOCAL_BITS = 33

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ value, independent of the session zone."""
    name = c if isinstance(c, str) else None
    if name is not None:
        return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_NTZ}, `{name}`)")
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)


def descending(c: Column) -> Column:
    """A numeric sort component that orders ``c`` descending (numbers or NTZ micros)."""
    return -c


def attach_positions(df: DataFrame, order_by: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column: each row's position in ascending ``order_by`` order.

    ``order_by`` must define a total order (append a unique column to break
    ties) and must not hold NULLs whose place matters; encode NULL placement
    with an explicit flag column. The job checkpoints the ranged data to the
    session's checkpoint folder.
    """
    from orderlane.sources.tables import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, mid, part, offset = "__sort_key", "__row_id", "__part", "__offset"
    ranged = (
        df.withColumn(key, F.struct(*order_by))
        .repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part_of = F.shiftright(F.col(mid), _LOCAL_BITS)
    counts = ranged.groupBy(part_of.alias(part)).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(offset))
    local = F.col(mid).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ranged.withColumn(part, part_of)
        .join(F.broadcast(offsets), part)
        .withColumn(name, F.col(offset) + local + 1)
        .drop(key, mid, part, offset)
    )


def first_rows(df: DataFrame, order_by: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their 1-based rank.

    Meant for short lists such as a dashboard's: it plans as a top-k
    (``TakeOrderedAndProject``). With ``n`` = 0 all rows are ranked.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if n > 0:
        top = df.withColumn("__sort_key", F.struct(*order_by)).orderBy("__sort_key").limit(n)
        w = Window.orderBy("__sort_key")
        return top.withColumn(name, F.row_number().over(w)).drop("__sort_key")
    return attach_positions(df, order_by, name).withColumn(name, F.col(name).cast("int"))
