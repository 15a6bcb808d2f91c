"""Repeated source rows, handled as a count instead of as rows.

Exports may repeat rows, and nothing bounds how often: one group of copies
could hold a large share of a table. Rows are therefore collapsed into
(row, copies) with an aggregate that runs partially before its shuffle, the
joins and the state fold work on distinct rows, and copies are only spelled
out where a result lists every row. Spelling out splits a large group into
pieces of at most ``PIECE_ROWS`` rows that are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "copies"
PIECE_ROWS = 10_000


def collapse_copies(df: DataFrame, name: str = COPIES) -> DataFrame:
    """One row per distinct row with the number of its copies (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str = COPIES, ordinal_col: str = "ordinal",
                  piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies 1, 2, ... in ``ordinal_col``.

    Rows with at most ``piece_rows`` copies are repeated where they are. Larger
    groups are first cut into pieces; the pieces are hash-partitioned by piece
    number before they are repeated, so one group's copies are produced by many
    tasks. The distinct rows are checkpointed first, so the two branches read
    them once from the checkpoint instead of computing them twice.
    """
    from orderlane.sources.tables import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.checkpoint(eager=True)
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    few = df.filter(n <= piece_rows).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias(ordinal_col))
    pieces = df.filter(n > piece_rows).select(
        *cols, count_col, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / piece_rows))).alias("__piece"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start = F.col("__piece") * piece_rows + 1
    stop = F.least(n, (F.col("__piece") + 1) * piece_rows)
    many = pieces.repartition(parts, "__piece").select(
        *cols, F.explode(F.sequence(start.cast("bigint"), stop.cast("bigint"))).alias(ordinal_col))
    return few.unionByName(many)
