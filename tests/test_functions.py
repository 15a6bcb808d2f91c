"""Column functions on hand-made rows, including odd ones.

Every id, message and payload below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlane.functions import display_label, event_status, is_single_json_object, parse_time, status_rank
from orderlane.operators.validate import decode_events, reject_invalid_events
from orderlane.schemas import MESSAGE_SCHEMA


def test_parse_time_is_strict(spark):
    cases = {
        "2018-02-28 10:00:00": dt.datetime(2018, 2, 28, 10, 0, 0),
        "2018-02-30 10:00:00": None,
        "2018-2-28 10:00:00": None,
        " 2018-02-28 10:00:00": None,
        "2018-02-28 10:00:00 ": None,
        "2018-02-28 10:00:00\n": None,
        "2018-02-28 10:00:60": None,
        "2018-02-28 24:00:00": None,
        "2018-02-28": None,
        "NaT": None,
        "": None,
        "31/04/2018 14:22": None,
        "2016-02-29 23:59:59": dt.datetime(2016, 2, 29, 23, 59, 59),
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_time("s").alias("t")).collect()}
    assert got == cases


def test_single_json_object(spark):
    cases = {
        '{"a": 1}': True,
        ' {"a": 1} ': True,
        "{}": True,
        '{"a": 1} {"b": 2}': False,
        '{"a": 1}xx': False,
        '{"a": 1': False,
        "[1, 2]": False,
        '"text"': False,
        "null": False,
        "": False,
        '{"a": 1},{"b": 2}': False,
        '{"a": 1}]': False,
        '{"a": [1, 2]}': True,
        '{"a": "}{"}': True,
        '\n{"a": 1}\r\n': True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_single_json_object("s").alias("ok")).collect()}
    assert got == cases


def test_event_status_and_rank(spark):
    types = ["ORDER_CREATED", "PAYMENT_APPROVED", "SELLER_SHIPPING_DEADLINE_SET", "SHIPPED_TO_CARRIER",
             "DELIVERED_TO_CUSTOMER", "ORDER_TERMINATED", "REVIEW_CREATED", "order_created", " ORDER_CREATED",
             "CARRIER_PING", None]
    df = spark.createDataFrame([(t,) for t in types], "t string")
    rows = df.select("t", event_status("t").alias("s")).collect()
    got = {r.t: r.s for r in rows}
    assert got["ORDER_CREATED"] == "CREATED"
    assert got["SELLER_SHIPPING_DEADLINE_SET"] == "SELLER_DEADLINE_SET"
    assert got["ORDER_TERMINATED"] == "TERMINATED"
    for other in ("REVIEW_CREATED", "order_created", " ORDER_CREATED", "CARRIER_PING", None):
        assert got[other] == "EVENT_RECEIVED"
    ranks = df.select(status_rank(event_status("t")).alias("r")).collect()
    assert min(r.r for r in ranks) == 0 and max(r.r for r in ranks) == 6


def test_display_label(spark):
    cases = {
        "SHIPPED_TO_CARRIER": "Shipped To Carrier",
        "EVENT_RECEIVED": "Event Received",
        "A__B": "A  B",
        "already Mixed_case": "Already mixed Case",
        "": "",
        None: "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.label for r in df.select("v", display_label("v").alias("label")).collect()}
    assert got == cases


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_reject_reasons_in_order(spark):
    ts = dt.datetime(2026, 11, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    ok = '{"customer_id": "CUST-1"}'
    rows = [
        (1, ts, None, "2018-01-01 00:00:00", "ORDER_CREATED", "ORD-1", ok),
        (2, ts, "  ", "junk", None, None, "{bad"),
        (3, ts, "e3", "2018-02-30 00:00:00", "ORDER_CREATED", "ORD-1", ok),
        (4, ts, "e4", "2018-01-01 00:00:00", "\t", "ORD-1", ok),
        (5, ts, "e5", "2018-01-01 00:00:00", "REVIEW_CREATED", None, ok),
        (6, ts, "e6", "2018-01-01 00:00:00", "ORDER_CREATED", "ORD-1", '{"a": 1'),
        (7, ts, "e7", "2018-01-01 00:00:00", "CARRIER_PING", "ORD-1", None),
        (8, ts, "e8", "2018-01-01 00:00:00", "order_created", "ord-1", ok),
    ]
    got = {r.received_seq: r.reject_reason for r in reject_invalid_events(_messages(spark, rows)).collect()}
    assert got == {
        1: "missing_event_id",
        2: "missing_event_id",
        3: "bad_event_time",
        4: "missing_event_type",
        5: "missing_order_id",
        6: "bad_payload",
        7: None,
        8: None,
    }


def test_decode_whole_floats_and_money(spark):
    ts = dt.datetime(2026, 11, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    payload = ('{"item_count": 2.0, "payment_installments": 3, "review_score": "4", "total_price": 1.005, '
               '"payment_value": 12, "estimated_delivery_date": "2018-01-05 00:00:00", "customer_state": "SP", '
               '"Customer_id": "wrong-case", "seller_id": null}')
    rows = [
        (1, ts, "e1", "2018-01-01 00:00:00", "PAYMENT_APPROVED", "ORD-1", payload),
        (2, ts, "e2", "2018-01-01 00:00:00", "PAYMENT_APPROVED", "ORD-1", '{"item_count": 2.5, "total_freight": "x"}'),
        (3, ts, "e3", "2018-01-01 00:00:00", "PAYMENT_APPROVED", "ORD-1", "[1]"),
        (4, ts, "e4", "2018-01-01 00:00:00", "PAYMENT_APPROVED", "ORD-1", None),
    ]
    got = {r.received_seq: r for r in decode_events(_messages(spark, rows)).collect()}
    one = got[1]
    assert one.payload_ok is True
    assert one.item_count == 2 and one.payment_installments == 3 and one.review_score == 4
    assert one.total_price == Decimal("1.01") and one.payment_value == Decimal("12.00")
    assert one.estimated_delivery_date == dt.datetime(2018, 1, 5)
    assert one.customer_id is None and one.seller_id is None and one.customer_state == "SP"
    assert got[2].item_count is None and got[2].total_freight is None and got[2].payload_ok is True
    assert got[3].payload_ok is False and got[3].item_count is None
    assert got[4].payload_ok is True and got[4].customer_state is None
