"""Alerts, status runs, lateness, restatements and stage times against plain sequential versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlane.operators import histories as H
from orderlane.operators.reports import daily_kpi, delivery_features
from orderlane.operators.state import order_state
from orderlane.operators.validate import accepted_messages, decode_payload, first_copies
from orderlane.schemas import STATUS_BY_EVENT
from orderlane.sources.messages import read_event_messages
from tests.conftest import data_dir

TABLES = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=TABLES)
def messages(spark, request):
    return read_event_messages(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def events(messages):
    """Accepted events by order, in arrival order."""
    rows = decode_payload(first_copies(accepted_messages(messages)), fields=("estimated_delivery_date",)).drop("payload_json").collect()
    by_order = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["received_seq"]):
        by_order[row["order_id"]].append(row)
    return by_order


def same(df, expected):
    assert sorted(map(str, (tuple(r) for r in df.collect()))) == sorted(map(str, expected))


def test_delivery_alerts(messages, events):
    expected = {}
    for order, rows in events.items():
        deadline = handover = delivery = estimate = None
        for r in rows:
            kind, t = r["event_type"], r["event_time"]
            deadline = t if kind == "SELLER_SHIPPING_DEADLINE_SET" else deadline
            handover = t if kind == "SHIPPED_TO_CARRIER" else handover
            delivery = t if kind == "DELIVERED_TO_CUSTOMER" else delivery
            estimate = estimate or r["estimated_delivery_date"]
            for name, due, happened in (("late_handover", deadline, handover), ("late_delivery", estimate, delivery)):
                if due and happened and happened > due:
                    expected.setdefault((order, name), (order, name, r["received_seq"], due, happened))
    assert len(expected) > 10
    same(H.delivery_alerts(first_copies(accepted_messages(messages))), expected.values())


def test_order_status_history(messages, events):
    expected = []
    for order, rows in events.items():
        runs = []
        for r in rows:
            status = STATUS_BY_EVENT.get(r["event_type"], "EVENT_RECEIVED")
            if runs and runs[-1][0] == status:
                runs[-1][3] += 1
            else:
                runs.append([status, r["received_seq"], r["event_time"], 1])
        ends = [run[2] for run in runs[1:]] + [None]
        expected += [(order, i, s, seq, start, end, n) for i, ((s, seq, start, n), end) in enumerate(zip(runs, ends), 1)]
    same(H.order_status_history(first_copies(accepted_messages(messages))), expected)


def test_late_arrivals(messages):
    count, late, newest = Counter(), defaultdict(list), None
    for r in messages.selectExpr("received_seq", "event_type", "try_cast(event_time AS timestamp_ntz) t", "event_time").orderBy("received_seq").collect():
        if r["t"] is None or len(r["event_time"]) != 19 or r["event_time"] != r["event_time"].strip():
            continue
        count[r["event_type"]] += 1
        if newest and newest - r["t"] > dt.timedelta(days=1):
            late[r["event_type"]].append(int((newest - r["t"]).total_seconds()))
        newest = max(newest or r["t"], r["t"])
    same(H.late_arrivals(messages), [(k, n, len(late[k]), max(late[k], default=None)) for k, n in count.items()])


def test_report_restatements(spark):
    messages = read_event_messages(spark, data_dir("sf0.001")).withColumn("received_at", F.expr("received_at + make_dt_interval(CAST(received_seq % 7 AS int))")).cache()
    days = sorted({r[0] for r in messages.select(F.to_date("received_at")).collect()})
    rows = messages.select("received_seq", F.to_date("received_at").alias("d")).orderBy("received_seq").collect()
    last_seq, newest = {}, None
    for r in rows:
        newest = max(newest or r["d"], r["d"])
        last_seq[newest] = r["received_seq"]
    before, expected = {}, []
    for day in [d for d in days if d in last_seq][:12]:
        report = {r[0]: tuple(r)[1:] for r in daily_kpi(delivery_features(order_state(messages.filter(F.col("received_seq") <= last_seq[day])))).collect()}
        zeros = (0, 0, 0)
        expected += [(d, day, *report.get(d, zeros)) for d in {*report, *before} if report.get(d, zeros) != before.get(d, zeros)]
        before = report
    same(H.report_restatements(messages).filter(F.col("arrival_day") <= day), expected)


def test_stage_times_match_sorted_lists(messages):
    state = order_state(messages)
    groups = defaultdict(list)
    for r in state.filter("order_purchase_timestamp IS NOT NULL").collect():
        for stage, (a, b) in H.STAGES.items():
            month = r["order_purchase_timestamp"].date().replace(day=1)
            groups[month, stage].append((r[b] - r[a]).total_seconds() / 3600 if r[a] and r[b] else None)
    at = lambda hours, share: hours[math.ceil(share * len(hours) / 100) - 1] if hours else None
    expected = []
    for key, hours in groups.items():
        timed = sorted(h for h in hours if h is not None)
        expected.append((*key, len(hours), len(timed), at(timed, 50), at(timed, 90)))
    same(H.lifecycle_stage_times(state), expected)
