"""Connected components of a graph given as pairs of ids, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every id in ``edges`` (columns ``a``, ``b``); a component is named by its smallest id.

    Alternates two steps until nothing changes: every node points its larger neighbours at the
    smallest one it knows, then its smaller neighbours likewise. Each step is a grouped minimum and
    a join, the edges never grow in number, and chains shorten by about half each time. Each result
    is stored, so the lineage stays short.
    """
    star = stored(_distinct(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))), "components")
    state = _state(star)
    while True:
        both = star.unionByName(star.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least")).withColumn("least", F.least("hi", "least"))
        larger = _distinct(both.join(least, "hi").filter("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi").select(
            F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("least").alias("lo"))
        star = stored(_distinct(smaller), "components")
        before, state = state, _state(star)
        if state == before:
            break
    return star.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        star.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("hi != lo").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
