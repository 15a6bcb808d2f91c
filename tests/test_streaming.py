"""Streaming consumers: any batches, file order and restarts give what the batch jobs give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlane.operators import histories
from orderlane.operators import reports as R
from orderlane.operators.histories import alerts_of, delivery_alerts
from orderlane.operators.scans import running
from orderlane.operators.state import order_state, order_timeline
from orderlane.operators.validate import accepted_messages, first_copies, rejected_messages
from orderlane.plans import messages as jobs
from orderlane.plans import streams
from orderlane.sources.messages import read_event_messages
from orderlane.sources.published import current_version, read_published
from orderlane.streaming import consume
from orderlane.streaming.refresh import refresh_on_change
from tests.conftest import data_dir


def _rows(df, drop=("updated_at", "consumed_at")):
    return sorted(map(str, (tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect())))


@pytest.fixture(scope="module")
def messages(spark):
    """The odd messages, and redeliveries that name another order and arrive before the original."""
    stored = read_event_messages(spark, data_dir("odd"))
    earlier = stored.filter("received_seq % 97 = 0 AND order_id IS NOT NULL").withColumns(
        {"received_seq": -F.col("received_seq"), "order_id": F.lit("ORD-000001")})
    return stored.unionByName(earlier).cache()


def store(messages, folder, parts):
    """Store some of five files of messages that are dealt out without regard to their order."""
    dealt = messages.withColumn("part", F.abs(F.hash("received_seq")) % 5).filter(F.col("part").isin(parts))
    for part in parts:
        dealt.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/event_messages.parquet")


def test_stream_delivers_each_row_once_in_bounded_batches(spark, messages, scratch_dir):
    store(messages, scratch_dir, [0, 1, 2])
    streams.stream_event_log(spark, scratch_dir, f"{scratch_dir}/out")
    store(messages, scratch_dir, [3, 4])
    out = streams.stream_event_log(spark, scratch_dir, f"{scratch_dir}/out")
    assert _rows(out.drop("batch_id")) == _rows(messages)
    assert [r[0] for r in out.select("batch_id").distinct().orderBy("batch_id").collect()] == [0, 1, 2, 3, 4]


def test_a_delivered_batch_is_recorded_by_one_task(spark, messages, scratch_dir):
    store(messages, scratch_dir, [0, 1])
    streams.stream_event_log(spark, scratch_dir, f"{scratch_dir}/out")
    assert len(spark.read.parquet(f"{scratch_dir}/out/attempts").inputFiles()) == 2


@pytest.mark.parametrize("job, expected", [
    (streams.ingest_order_state, order_state),
    (streams.ingest_order_timeline, order_timeline),
    (streams.delivery_alerts, lambda m: delivery_alerts(first_copies(accepted_messages(m)))),
])
def test_streamed_tables_equal_batch_tables(spark, messages, scratch_dir, job, expected):
    out = f"{scratch_dir}/out"
    store(messages, scratch_dir, [4, 2])
    job(spark, scratch_dir, out)
    store(messages, scratch_dir, [0, 3, 1])
    assert _rows(job(spark, scratch_dir, out)) == _rows(expected(messages))
    assert consume.read_feed(spark, out).count() == accepted_messages(messages).count()
    rejected = rejected_messages(messages).drop("event_time_ts")
    assert _rows(consume.read_quarantine(spark, out).select(*rejected.columns)) == _rows(rejected)


def test_alerts_scan_only_events_that_bring_a_time_they_compare(spark, monkeypatch):
    scanned = []
    monkeypatch.setattr(histories, "running", lambda df, *args, **totals: scanned.append(df.count()) or running(df, *args, **totals))
    made_up = [(1, "SELLER_SHIPPING_DEADLINE_SET", 1, None), (2, "REVIEW_CREATED", 2, None), (3, "SHIPPED_TO_CARRIER", 3, None),
               (4, "DELIVERED_TO_CUSTOMER", 5, None), (5, "PAYMENT_APPROVED", 6, None), (6, "ORDER_CREATED", 7, 4)]
    events = spark.createDataFrame([("o", seq, kind, dt.datetime(2018, 1, day), due and dt.datetime(2018, 1, due)) for seq, kind, day, due in made_up],
                                   "order_id string, received_seq bigint, event_type string, event_time timestamp_ntz, estimated_delivery_date timestamp_ntz")
    assert sorted((r.alert, r.received_seq, r.due_at.day, r.happened_at.day) for r in alerts_of(events).collect()) == [
        ("late_delivery", 6, 4, 5), ("late_handover", 3, 1, 3)]
    assert scanned == [4]


def test_fan_out_consumers_agree(spark):
    rows = {r.consumer: (r.messages_received, r.distinct_events)
            for r in streams.fan_out_events(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {"state", "timeline"} and rows["state"] == rows["timeline"]
    assert rows["state"][0] > rows["state"][1]


def test_upsert_is_idempotent_for_any_split(spark, messages, scratch_dir):
    expected = _rows(order_state(messages))
    for split in (-10**9, 3000, 10**9):
        folder = f"{scratch_dir}/{split}"
        later = messages.filter(F.col("received_seq") > split)
        streams.merge_messages(messages.filter(F.col("received_seq") <= split), folder)
        assert _rows(streams.merge_messages(later, folder)) == expected
    assert _rows(streams.merge_messages(later.unionByName(messages.limit(500)), folder)) == expected


def test_lookup_follows_redeliveries_that_name_another_order(spark, messages, scratch_dir):
    store(messages, scratch_dir, [0, 1, 2, 3, 4])
    ids = ["ORD-000000", "ORD-000001", "ORD-000002", "nothing"]
    assert _rows(jobs.order_lookup(spark, scratch_dir, ids)) == _rows(order_state(messages).filter(F.col("order_id").isin(ids)))


def test_second_runs_append_nothing(spark, messages, scratch_dir):
    store(messages, scratch_dir, [0, 1])
    for job in (jobs.event_archive, jobs.event_feed, jobs.reject_invalid_events):
        job(spark, scratch_dir, scratch_dir)
    store(messages, scratch_dir, [2])
    seen = {}
    for job in (jobs.event_archive, jobs.event_feed, jobs.reject_invalid_events):
        job(spark, scratch_dir, scratch_dir)
        seen[job.__name__] = job(spark, scratch_dir, scratch_dir)
    stored = read_event_messages(spark, scratch_dir)
    accepted = accepted_messages(stored)
    assert seen["event_archive"].count() == accepted.select("event_id").distinct().count()
    assert seen["event_feed"].count() == accepted.count() and seen["reject_invalid_events"].count() == stored.count()
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == rejected_messages(stored).count()


def test_report_loop_refreshes_from_committed_state(spark, messages, scratch_dir):
    folder, out, progress = f"{scratch_dir}/order_state", f"{scratch_dir}/reports", f"{scratch_dir}/progress"
    consume.drain(refresh_on_change(spark, folder, out, progress, available_now=True))
    assert current_version(spark, f"{out}/published") is None
    streams.merge_messages(messages, scratch_dir)
    consume.drain(refresh_on_change(spark, folder, out, progress, available_now=True))
    assert _rows(read_published(spark, f"{out}/published", "daily_kpi")) == _rows(R.daily_kpi(R.delivery_features(order_state(messages))))
