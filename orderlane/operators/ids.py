"""Readable surrogate ids (``ORD-000001``) for the source ids of six kinds.

The distinct, non-blank source ids of each kind are sorted by code point and
numbered from 1. All six kinds are numbered in one distributed pass: the
union is ranked globally and each kind's starting offset is subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.operators.ordering import attach_positions
from orderlane.schemas import ID_PREFIXES

# Map name -> (table, column) that supplies its source ids.
ID_SOURCES = {
    "order": ("shop_orders", "order_id"),
    "customer": ("buyers", "customer_id"),
    "customer_unique": ("buyers", "customer_unique_id"),
    "seller": ("sellers", "seller_id"),
    "product": ("products", "product_id"),
    "review": ("order_reviews", "review_id"),
}


def source_ids(tables: dict[str, DataFrame], maps=tuple(ID_SOURCES)) -> DataFrame:
    """Distinct (map_name, original_id) pairs; NULL and blank ids are skipped, others kept untrimmed."""
    parts = []
    for name in maps:
        table, column = ID_SOURCES[name]
        ids = tables[table].select(F.lit(name).alias("map_name"), F.col(column).alias("original_id"))
        parts.append(ids.filter(F.col("original_id").rlike(r"\S")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def surrogate_id_map(tables: dict[str, DataFrame], maps=tuple(ID_SOURCES), known: DataFrame | None = None) -> DataFrame:
    """One row per map and original id with its readable id.

    Numbers above 999999 keep all their digits (``%06d`` pads, never cuts). With ``known``, the rows
    of earlier maps, only the ids that these lack are returned, numbered on from the highest there.
    """
    ids = source_ids(tables, maps)
    if known is not None:
        ids = ids.join(known, ["map_name", "original_id"], "left_anti")
    ranked = attach_positions(ids, [F.col("map_name"), F.col("original_id")])
    starts = ranked.groupBy("map_name").agg((F.min("position") - 1).alias("__start"))
    if known is not None:
        number = F.substring_index("readable_id", "-", -1).cast("bigint")
        taken = known.groupBy("map_name").agg(F.max(number).alias("__taken"))
        starts = starts.join(taken, "map_name", "left").select(
            "map_name", (F.col("__start") - F.coalesce("__taken", F.lit(0))).alias("__start"))
    prefix = F.create_map(*[x for name in maps for x in (F.lit(name), F.lit(ID_PREFIXES[name]))])
    return (
        ranked.join(F.broadcast(starts), "map_name")
        .select(
            "map_name",
            "original_id",
            F.format_string("%s-%06d", prefix[F.col("map_name")], F.col("position") - F.col("__start"))
            .alias("readable_id"),
        )
    )


def id_map(maps: DataFrame, name: str) -> DataFrame:
    """One kind's crosswalk as ``original_<name>_id``, ``<name>_id``."""
    return maps.filter(F.col("map_name") == name).select(
        F.col("original_id").alias(f"original_{name}_id"), F.col("readable_id").alias(f"{name}_id")
    )


def apply_id_maps(orders: DataFrame, buyers: DataFrame, maps: DataFrame) -> DataFrame:
    """Readable order, customer and unique-customer ids for each exported order row.

    Repeated buyer rows are copies, so buyers are reduced to one row per
    customer first and add no rows. Unmatched values give NULL.
    """
    from orderlane.operators.copies import COPIES, collapse_copies, expand_copies

    people = buyers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    o = collapse_copies(orders.select(F.col("order_id").alias("original_order_id"),
                                      F.col("customer_id").alias("original_customer_id")))
    joined = (
        o.join(id_map(maps, "order"), "original_order_id", "left")
        .join(id_map(maps, "customer"), "original_customer_id", "left")
        .join(people.withColumnRenamed("customer_id", "original_customer_id")
              .withColumnRenamed("customer_unique_id", "original_customer_unique_id"),
              "original_customer_id", "left")
        .join(id_map(maps, "customer_unique"), "original_customer_unique_id", "left")
        .select("original_order_id", "order_id", "original_customer_id", "customer_id", "customer_unique_id", COPIES)
    )
    return expand_copies(joined).drop("ordinal")
