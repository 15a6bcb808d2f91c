"""The Spark fold against a plain sequential replay of the per-event upsert.

Messages are generated with redeliveries, NULL payload values, unknown types
and reviews; the order of folding and the split into batches must not matter.
All generated ids and payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlane.operators.state import order_state
from orderlane.schemas import MESSAGE_SCHEMA, STATUS_BY_EVENT
from orderlane.plans.streams import merge_messages

TYPES = ["ORDER_CREATED", "PAYMENT_APPROVED", "SELLER_SHIPPING_DEADLINE_SET", "SHIPPED_TO_CARRIER",
         "DELIVERED_TO_CUSTOMER", "ORDER_TERMINATED", "REVIEW_CREATED", "REVIEW_ANSWERED", "CARRIER_PING"]
MILESTONES = {"PAYMENT_APPROVED": "order_approved_at", "SELLER_SHIPPING_DEADLINE_SET": "shipping_limit_date",
              "SHIPPED_TO_CARRIER": "order_delivered_carrier_date",
              "DELIVERED_TO_CUSTOMER": "order_delivered_customer_date"}
FIRST_KEYS = {"customer_id": "customer_id", "seller_id": "seller_id", "product_id": "product_id",
              "customer_state": "customer_state", "total_price": "total_price", "total_freight": "total_freight",
              "order_estimated_delivery_date": "estimated_delivery_date"}


@st.composite
def message_sets(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    rows, seq = [], 0
    for i in range(n):
        seq += draw(st.integers(min_value=1, max_value=3))
        etype = draw(st.sampled_from(TYPES))
        order = draw(st.sampled_from(["ORD-000000", "ORD-000001", "ORD-000002"]))
        t = dt.datetime(2018, 1, 1) + dt.timedelta(hours=draw(st.integers(min_value=0, max_value=200)))
        payload = {
            "customer_id": draw(st.sampled_from([None, "CUST-1", "CUST-2"])),
            "seller_id": draw(st.sampled_from([None, "SEL-1"])),
            "customer_state": draw(st.sampled_from([None, "SP", "RJ"])),
            "total_price": draw(st.sampled_from([None, 1.5, 20.25])),
            "estimated_delivery_date": draw(st.sampled_from([None, "2018-01-05 00:00:00"])),
            "payment_type": draw(st.sampled_from([None, "boleto", "credit_card,voucher"])),
            "payment_value": draw(st.sampled_from([None, 10.0, 3.33])),
            "review_score": draw(st.sampled_from([None, 1.0, 5])),
        }
        rows.append([seq, f"e{i}", t.strftime("%Y-%m-%d %H:%M:%S"), etype, order, json.dumps(payload)])
    for _ in range(draw(st.integers(min_value=0, max_value=5))):
        original = draw(st.sampled_from(rows))
        seq += 1
        rows.append([seq] + original[1:])
    return rows


def sequential_fold(rows):
    """The per-event upsert, replayed one message at a time in arrival order."""
    seen, state = set(), {}
    for seq, eid, t, etype, order, payload_text in sorted(rows):
        if eid in seen:
            continue
        seen.add(eid)
        p = json.loads(payload_text)
        ts = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        s = state.get(order)
        if s is None:
            s = state[order] = {"order_purchase_timestamp": ts if etype == "ORDER_CREATED" else None}
        for col, key in FIRST_KEYS.items():
            if s.get(col) is None and p.get(key) is not None:
                value = p[key]
                if key == "estimated_delivery_date":
                    value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
                s[col] = value
        s["status"] = STATUS_BY_EVENT.get(etype, "EVENT_RECEIVED")
        s["last_event_time"] = ts
        if etype in MILESTONES:
            s[MILESTONES[etype]] = ts
        if etype == "PAYMENT_APPROVED":
            s["payment_type"], s["payment_value"] = p.get("payment_type"), p.get("payment_value")
        if etype == "REVIEW_CREATED":
            s["review_score"] = p.get("review_score")
    return state


def _frame(spark, rows):
    now = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(r[0], now, *r[1:]) for r in rows], MESSAGE_SCHEMA)


def _comparable(row):
    out = {}
    for k, v in row.items():
        if k == "updated_at":
            continue
        if k == "order_estimated_delivery_date" and isinstance(v, str):
            v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        if hasattr(v, "as_tuple"):
            v = float(v)
        if k == "review_score" and v is not None:
            v = int(v)
        out[k] = v
    return out


def _assert_matches(spark_rows, expected):
    got = {r.order_id: _comparable(r.asDict()) for r in spark_rows}
    assert set(got) == set(expected)
    for order, exp in expected.items():
        g = got[order]
        for k, v in exp.items():
            v = float(v) if isinstance(v, float) else v
            assert g.get(k) == v, (order, k, g.get(k), v)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=message_sets())
def test_fold_matches_sequential_upsert(spark, rows):
    _assert_matches(order_state(_frame(spark, rows)).collect(), sequential_fold(rows))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=message_sets(), cut=st.floats(min_value=0.0, max_value=1.0))
def test_batches_merge_to_the_same_state(spark, scratch_dir, rows, cut):
    """Merging two batches (in arrival order) and re-merging the second changes nothing."""
    ordered = sorted(rows)
    k = int(len(ordered) * cut)
    folder = f"{scratch_dir}/state-{uuid.uuid4().hex}"
    merge_messages(_frame(spark, ordered[:k]), folder)
    merge_messages(_frame(spark, ordered[k:]), folder)
    merged = merge_messages(_frame(spark, ordered[k:]), folder)
    _assert_matches(merged.collect(), sequential_fold(rows))
