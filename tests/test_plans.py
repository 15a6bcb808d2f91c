"""Physical-plan checks: no Python in the hot path, no single-task windows, pruning and pushdown."""

from __future__ import annotations

import pytest

from orderlane.plans import exports, messages
from orderlane.plans.streams import merge_messages
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

WHOLE_TABLE_JOBS = {
    "order_state": messages.order_state,
    "order_state_corrected": messages.order_state_corrected,
    "order_timeline": messages.order_timeline,
    "event_archive": messages.event_archive,
    "decode_events": messages.decode_events,
    "delivery_features": messages.delivery_features,
    "daily_kpi": messages.daily_kpi,
    "seller_performance": messages.seller_performance,
    "region_delay": messages.region_delay,
    "payment_summary": exports.payment_summary,
    "item_summary": exports.item_summary,
    "enrich_orders": exports.enrich_orders,
    "translate_categories": exports.translate_categories,
}


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(WHOLE_TABLE_JOBS))
def test_no_python_and_no_single_partition(spark, capsys, name):
    plan = plan_text(WHOLE_TABLE_JOBS[name](spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_reports_prune_columns(spark, capsys):
    plan = plan_text(messages.daily_kpi(spark, data_dir("sf0.001")), capsys)
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("received_at" not in line for line in scan)


def test_lookup_shuffles_no_other_events(spark, capsys):
    plan = plan_text(messages.order_lookup(spark, data_dir("sf0.001"), ["ORD-000001"]), capsys)
    tree = plan.partition("== Physical Plan ==")[2].partition("\n\n")[0].splitlines()
    scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line)
    above = [line.strip(" :+-*") for line in tree[:scan]]
    joins = [i for i, line in enumerate(above) if line.startswith("BroadcastHashJoin LeftSemi")]
    assert len(joins) == 2 and not any("Join" in line and "Broadcast" not in line for line in above)
    assert not any(line.startswith("Exchange hashpartitioning") for line in above[joins[-1]:])


def test_summary_aggregates_partially_before_its_single_task(spark, capsys):
    plan = plan_text(messages.kpi_summary(spark, data_dir("sf0.001")), capsys)
    assert "partial_count" in plan


def _exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("(") and " Exchange" in line
               and "BroadcastExchange" not in line)


def test_shuffle_counts(spark, capsys):
    # Spreading the single-row-group input, de-duplicating by event id and folding by order id.
    state_plan = plan_text(messages.order_state(spark, data_dir("sf0.001")), capsys)
    assert 2 <= _exchanges(state_plan) <= 3
    # Plus one aggregate by day and the newest-first sort.
    daily_plan = plan_text(messages.daily_kpi(spark, data_dir("sf0.001")), capsys)
    assert _exchanges(daily_plan) <= 5
