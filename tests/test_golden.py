"""Four hand-worked orders taken through the whole pipeline, in log order and as received messages.

All ids, names and times are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlane.operators import events as EV
from orderlane.operators import reports as R
from orderlane.operators.fold import fold_events
from orderlane.operators.state import order_state
from orderlane.schemas import EXPORT_SCHEMAS


def _t(day: int, hh: int, mm: int = 0) -> str:
    return f"2018-01-{day:02d} {hh:02d}:{mm:02d}:00"


@pytest.fixture(scope="module")
def tables(spark):
    orders = [
        ("a", "c1", "delivered", _t(1, 23, 50), _t(2, 8), _t(3, 10), _t(5, 11, 50), _t(5, 0)),
        ("b", "c1", "delivered", _t(2, 12), None, _t(3, 12), _t(4, 12), _t(10, 0)),
        ("c", "c1", "canceled", _t(2, 9), _t(2, 9), None, None, _t(15, 0)),
        ("d", "c1", "delivered", _t(3, 10), None, _t(3, 9), _t(6, 10), _t(20, 0)),
    ]
    lines = [("a", 1, "p1", "s2", _t(4, 0), 10.0, 1.0), ("a", 2, "p2", "s1", _t(3, 0), 20.0, 2.0),
             ("d", 1, "p2", "s1", _t(8, 0), 7.0, 0.5)]
    payments = [("a", 1, "voucher", 1, 3.0), ("a", 2, "credit_card", 3, 30.0), ("c", 1, "boleto", 1, 5.0)]
    reviews = [("r1", "a", 4, None, None, _t(6, 0), _t(7, 9))]
    buyers = [("c1", "u1", "01001", "são paulo", "SP")]
    sellers = [("s1", "01002", "campinas", "SP"), ("s2", "20000", "rio de janeiro", "RJ")]
    products = [("p1", "beleza_saude"), ("p2", "sem_traducao")]
    categories = [("beleza_saude", "health_beauty")]
    rows = {"shop_orders": orders, "order_lines": lines, "order_payments": payments, "order_reviews": reviews,
            "buyers": buyers, "sellers": sellers, "products": products, "category_names": categories}
    return {name: spark.createDataFrame(data, EXPORT_SCHEMAS[name]) for name, data in rows.items()}


@pytest.fixture(scope="module")
def source(tables):
    return EV.SourceEvents(tables)


def _log_state(source, corrected=False):
    ordering = F.struct(F.col("event_time"), F.col("event_type"), F.col("event_id"))
    return fold_events(source.fold_input(), ordering, corrected=corrected)


def _by_order(df):
    return {r.order_id: r for r in df.collect()}


def test_event_counts(source):
    counts = {r.order_id: r["count"] for r in source.all_events().groupBy("order_id").count().collect()}
    assert counts == {"ORD-000001": 7, "ORD-000002": 3, "ORD-000003": 3, "ORD-000004": 4}


def test_state_in_log_order(source):
    state = _by_order(_log_state(source))
    a, b, c, d = (state[f"ORD-00000{i}"] for i in range(1, 5))
    assert (a.status, b.status, c.status, d.status) == ("EVENT_RECEIVED", "DELIVERED", "APPROVED",
                                                        "SELLER_DEADLINE_SET")
    assert a.seller_id == "SEL-000002" and a.payment_type == "credit_card,voucher"
    assert a.payment_value == Decimal("33.00") and a.review_score == 4
    assert a.shipping_limit_date == dt.datetime(2018, 1, 3, 0, 0)
    assert b.seller_id is None and b.total_price is None
    assert d.order_purchase_timestamp is None


def test_corrected_state(source):
    state = _by_order(_log_state(source, corrected=True))
    assert [state[f"ORD-00000{i}"].status for i in range(1, 5)] == ["DELIVERED", "DELIVERED", "TERMINATED",
                                                                     "DELIVERED"]
    assert state["ORD-000004"].order_purchase_timestamp == dt.datetime(2018, 1, 3, 10, 0)


def test_summary(source):
    s = R.kpi_summary(_log_state(source)).first()
    assert (s.total_orders, s.delivered_orders, s.shipped_orders, s.approved_orders, s.created_orders,
            s.late_deliveries) == (4, 1, 0, 1, 0, 1)
    assert s.avg_delivery_days == pytest.approx(2.75)
    c = R.kpi_summary(_log_state(source, corrected=True)).first()
    assert (c.delivered_orders, c.approved_orders) == (3, 0)
    assert c.avg_delivery_days == pytest.approx(2.8333, abs=1e-4)


def test_daily_report(source):
    def days(state):
        return {r.event_date.day: (r.orders_created, r.orders_delivered, r.late_deliveries)
                for r in R.daily_kpi(R.delivery_features(state)).collect()}

    assert days(_log_state(source)) == {6: (0, 1, 0), 5: (0, 1, 1), 4: (0, 1, 0), 2: (2, 0, 0), 1: (1, 0, 0)}
    corrected = days(_log_state(source, corrected=True))
    assert corrected[3] == (1, 0, 0) and len(corrected) == 6


def test_seller_report(source):
    rows = {r.seller_id: (r.delivered_orders, r.late_deliveries, r.avg_delivery_days)
            for r in R.seller_performance(R.delivery_features(_log_state(source))).collect()}
    assert rows == {"SEL-000002": (1, 1, 4.0), "": (1, 0, 2.0), "SEL-000001": (1, 0, None)}
    published = {r.seller_id: r.avg_delivery_days
                 for r in R.published_sellers(R.seller_performance(R.delivery_features(_log_state(source)))).collect()}
    assert published["SEL-000001"] == 0.0
    corrected = R.seller_performance_corrected(
        R.delivery_features(_log_state(source, corrected=True), keep_null_seller=True))
    assert {r.seller_id: r.avg_delivery_days for r in corrected.collect()} == {"SEL-000002": 4.0, "SEL-000001": 3.0}


def test_received_messages_give_the_same_state(spark, source):
    """Replaying the built log as messages, in log order, folds to the same state."""
    log = source.event_log()
    seq = EV.master_event_stream(source.all_events()).select("event_id", "seq")
    messages = log.join(seq, "event_id").select(
        F.col("seq").alias("received_seq"),
        F.current_timestamp().alias("received_at"),
        "event_id",
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        "event_type", "order_id", "payload_json",
    )
    from_messages = _by_order(order_state(messages))
    from_log = _by_order(_log_state(source))
    assert set(from_messages) == set(from_log)
    for oid, row in from_log.items():
        assert row.asDict() | {"updated_at": None} == from_messages[oid].asDict() | {"updated_at": None}
