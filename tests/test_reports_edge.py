"""Report edge cases on hand-made state rows: empty state, many sellers, on-time boundary.

The ids and times are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from orderlane.operators import reports as R
from orderlane.plans.publishing import export_reports, publish_reports, read_seller_export, report_frames
from orderlane.sources.published import read_published

STATE = ("order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
         "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, status string")


def test_empty_state_gives_empty_reports(spark, scratch_dir):
    state = spark.createDataFrame([], STATE)
    reports = report_frames(state)
    export_reports(reports, f"{scratch_dir}/exports")
    publish_reports(reports, f"{scratch_dir}/published")
    assert read_seller_export(spark, f"{scratch_dir}/exports").count() == 0
    assert read_published(spark, f"{scratch_dir}/published", "daily_kpi").count() == 0
    summary = R.kpi_summary(state).first()
    assert summary.total_orders == 0 and summary.late_deliveries == 0 and summary.avg_delivery_days is None


def test_more_than_500_sellers(spark, scratch_dir):
    t0 = dt.datetime(2018, 1, 1, 10)
    rows = [(f"o{i}", f"s{i:04d}", t0, t0 + dt.timedelta(days=i % 7 + 1), dt.datetime(2018, 1, 4), "DELIVERED")
            for i in range(620)]
    rows.append(("o-none", None, None, t0, None, "DELIVERED"))
    state = spark.createDataFrame(rows, STATE)
    reports = report_frames(state)
    export_reports(reports, f"{scratch_dir}/exports")
    publish_reports(reports, f"{scratch_dir}/published")
    exported = read_seller_export(spark, f"{scratch_dir}/exports")
    assert exported.count() == 621
    assert exported.filter("seller_id = ''").first().avg_delivery_days is None
    published = read_published(spark, f"{scratch_dir}/published", "seller_performance")
    assert published.count() == 500
    assert published.filter("avg_delivery_days IS NULL").count() == 0
    export_reports(reports, f"{scratch_dir}/exports")
    assert read_seller_export(spark, f"{scratch_dir}/exports").count() == 621


def test_delivery_at_the_estimate_is_on_time(spark):
    est = dt.datetime(2018, 1, 5, 0, 0)
    rows = [("on", "s", dt.datetime(2018, 1, 1), est, est, "DELIVERED"),
            ("late", "s", dt.datetime(2018, 1, 1), est + dt.timedelta(seconds=1), est, "DELIVERED"),
            ("night", "s", dt.datetime(2018, 1, 1, 23, 50), dt.datetime(2018, 1, 2, 0, 10), None, "DELIVERED")]
    features = {r.order_id: r for r in R.delivery_features(spark.createDataFrame(rows, STATE)).collect()}
    assert features["on"].is_late == 0 and features["late"].is_late == 1 and features["night"].is_late == 0
    assert features["night"].delivery_days == 1
    elapsed = R.kpi_summary(spark.createDataFrame(rows[2:], STATE)).first().avg_delivery_days
    assert abs(elapsed - 20 / 1440) < 1e-9
