"""Strict payload checks, exact CSV text, single rounding, and the follow-up reports, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlane.functions.payload import is_single_json_object
from orderlane.operators import reports as R
from orderlane.operators.summaries import payment_summary
from orderlane.schemas import EXPORT_SCHEMAS
from orderlane.sources.export_csv import read_export_csv, write_export_csv


@pytest.mark.parametrize("text,valid", [
    ('{"a": 1}', True), (' {"a": {"b": [1]}}\n', True), ("{}", True),
    ('{"a": "x\ny"}', False), ("{'a': 'x'}", False), ('{"a":1}][{"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1, "a":2}', False), ('{"a":', False), ("[1]", False),
    ('{"a": "}"}', True), ('{"a": 1} }', False), ('{"a": 1} x}', False), ("{},0]{}", False), ("{'a': 1, \"b\": 2}", False), ('{"a": 1}\n', True),
])
def test_payload_is_one_strict_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_single_json_object("t")).first()
    assert bool(row[0]) is valid


def test_flat_payloads_are_told_apart_without_a_regular_expression(spark):
    texts = spark.createDataFrame([('{"a": "é€"}', True), ("{", False), ("}", False), (None, False)], "t string, valid boolean")
    checked = texts.select("valid", F.coalesce(is_single_json_object("t"), F.lit(False)).alias("ok"))
    assert "RLIKE" not in checked._jdf.queryExecution().analyzed().toString()
    assert all(r.ok is r.valid for r in checked.collect())


def test_csv_keeps_blank_text(spark, scratch_dir):
    schema = EXPORT_SCHEMAS["sellers"]
    rows = [("s1", "", None, "SP"), ("s2", "01", " a\n\"b\" ", "")]
    write_export_csv({"sellers": spark.createDataFrame(rows, schema)}, scratch_dir)
    back = read_export_csv(spark, scratch_dir, ("sellers",))["sellers"].collect()
    assert sorted(map(tuple, back)) == rows


def test_amounts_are_summed_before_rounding(spark):
    rows = [("o", "voucher", 1, 0.004)] * 3
    paid = payment_summary(spark.createDataFrame(rows, "order_id string, payment_type string, payment_installments int, payment_value double"))
    assert float(paid.first()["payment_value"]) == 0.01


def test_shipping_lag_and_overdue_orders(spark):
    t = lambda day, hour=0, minute=0: dt.datetime(2018, 1, day, hour, minute)
    schema = ("order_id string, seller_id string, customer_state string, status string, order_approved_at timestamp_ntz, "
              "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    state = spark.createDataFrame([
        ("a", None, "SP", "SHIPPED", t(1), t(1, 1, 30), None, t(5)),
        ("b", None, "SP", "DELIVERED", t(2), t(1, 23), t(9), t(5)),
        ("c", "s", "RJ", "TERMINATED", t(2), None, None, t(5)),
        ("d", "s", "RJ", "CREATED", None, t(3), None, t(7)),
    ], schema)
    assert [tuple(r) for r in R.seller_shipping_lag(state).collect()] == [("", 2, 0.25)]
    as_of = spark.range(1).select(F.lit("2018-01-07 00:00:00").cast("timestamp_ntz").alias("as_of"))
    assert [(r["order_id"], r["days_overdue"]) for r in R.overdue_orders(state, as_of).collect()] == [("a", 2)]
