"""The built event log: saved and read back exactly, full payload keys, unique ids."""

from __future__ import annotations

import json

from orderlane.operators import events as EV
from orderlane.operators.ids import surrogate_id_map
from orderlane.plans.publishing import build_event_log, read_id_maps
from orderlane.schemas import BASE_PAYLOAD_FIELDS
from orderlane.sources.messages import CSV_FILE_ROWS, read_event_log, write_event_log
from orderlane.sources.tables import read_export_tables
from tests.conftest import data_dir

KEYS = {
    "PAYMENT_APPROVED": set(BASE_PAYLOAD_FIELDS) | {"payment_type", "payment_value", "payment_installments"},
    "ORDER_TERMINATED": set(BASE_PAYLOAD_FIELDS) | {"terminal_status"},
    "REVIEW_CREATED": {"review_id", "original_review_id", "review_score"},
    "REVIEW_ANSWERED": {"review_id", "original_review_id"},
}


def test_build_saves_log_and_maps(spark, scratch_dir):
    tables = read_export_tables(spark, data_dir("odd"))
    back = build_event_log(tables, f"{scratch_dir}/out")
    built = EV.SourceEvents(tables).event_log()
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in built.collect())
    assert back.select("event_id").distinct().count() == back.count()
    for row in back.select("event_type", "payload_json").collect():
        assert set(json.loads(row.payload_json)) == KEYS.get(row.event_type, set(BASE_PAYLOAD_FIELDS))
    maps = read_id_maps(spark, f"{scratch_dir}/out/id_maps")
    expected = surrogate_id_map(tables)
    assert maps.exceptAll(expected).count() == 0 and expected.exceptAll(maps).count() == 0


def test_rebuild_replaces_and_keeps_ids(spark, scratch_dir):
    tables = read_export_tables(spark, data_dir("sf0.001"))
    first = build_event_log(tables, f"{scratch_dir}/out").select("event_id")
    ids = {r.event_id for r in first.collect()}
    second = build_event_log(tables, f"{scratch_dir}/out")
    assert {r.event_id for r in second.select("event_id").collect()} == ids
    assert second.count() == len(ids)


def test_missing_table_fails_before_output(spark, scratch_dir):
    import pytest

    with pytest.raises(Exception):
        read_export_tables(spark, f"{scratch_dir}/nothing")


def test_log_order_is_time_type_order(spark):
    tables = read_export_tables(spark, data_dir("sf0.001"))
    ranked = EV.master_event_stream(EV.SourceEvents(tables).all_events()).orderBy("seq").collect()
    keys = [(r.event_time, r.event_type, r.order_id is None, r.order_id or "", r.event_id) for r in ranked]
    assert keys == sorted(keys)
    assert [r.seq for r in ranked] == list(range(1, len(ranked) + 1))
    prefix = EV.event_log_prefix(EV.SourceEvents(tables).all_events(), 50).orderBy("seq").collect()
    assert [(r.event_time, r.event_type, r.order_id) for r in prefix] == \
        [(r.event_time, r.event_type, r.order_id) for r in ranked[:50]]


def test_csv_log_is_cut_into_files_that_one_task_can_read(spark, scratch_dir):
    rows = spark.range(CSV_FILE_ROWS * 2 + 1, numPartitions=1).selectExpr(
        "string(id) AS event_id", "timestamp_ntz'2018-01-01 00:00:00' AS event_time", "'ORDER_CREATED' AS event_type", "'o' AS order_id", "'{}' AS payload_json")
    write_event_log(rows, scratch_dir, "csv")
    back = read_event_log(spark, scratch_dir, "csv")
    assert len(back.inputFiles()) == 3 and back.select("event_id").distinct().count() == CSV_FILE_ROWS * 2 + 1
