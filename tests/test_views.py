"""Limits and ids of the dashboard views, and the readable-id format."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from orderlane.operators.ids import surrogate_id_map
from orderlane.operators.ordering import attach_positions, first_rows
from orderlane.operators.state import event_feed, order_state
from orderlane.sources.messages import read_event_messages
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def state(spark):
    return order_state(read_event_messages(spark, data_dir("sf0.001")))


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v"))
    ranked = attach_positions(df, [F.col("v")], partitions=7)
    rows = ranked.collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    assert all(r.position == r.v + 1 for r in rows)
    top = first_rows(df, [-F.col("v")], 3).orderBy("rank").collect()
    assert [(r.v, r["rank"]) for r in top] == [(4999, 1), (4998, 2), (4997, 3)]


def test_readable_ids_skip_blanks_and_keep_digits(spark):
    ids = [(f"id{i:07d}",) for i in range(1_000_001)] + [(None,), ("",), (" \t",), (" id0000000",), ("id0000000",)]
    orders = spark.createDataFrame(ids, "order_id string")
    maps = surrogate_id_map({"shop_orders": orders}, ("order",))
    assert maps.count() == 1_000_002
    got = {r.original_id: r.readable_id for r in
           maps.filter(F.col("original_id").isin(" id0000000", "id0000000", "id1000000")).collect()}
    assert got == {" id0000000": "ORD-000001", "id0000000": "ORD-000002", "id1000000": "ORD-1000002"}
