"""Tests for physical plan properties that matter at scale: scan pruning, shuffle counts, and limit pushdown."""

import re

import pytest

from tests.support import measured_work
from tickloom.plans import alerts, detection, ingestion, models, reports, windows


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(query):
        query(spark, f"{data_root}/sf0.01").explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_tumbling_metrics_prune_columns_and_shuffle_once(plan):
    plan_text = plan(windows.tumbling_metrics)
    assert extract_plan_operators(plan_text).count("Exchange") == 1
    assert "trade_id" not in plan_text and "partial_sum" in plan_text


def test_features_use_one_shuffle_and_one_window(plan):
    operators = extract_plan_operators(plan(detection.trade_features))
    assert [
        operators.count(op) for op in ("Exchange", "Sort", "Window", "ArrowEvalPython")
    ] == [1, 1, 1, 0]


def test_scoring_adds_no_shuffle_or_sort_to_feature_plan(plan):
    operators = extract_plan_operators(plan(detection.detect_anomalies))
    assert [
        operators.count(op) for op in ("Exchange", "Sort", "Window", "ArrowEvalPython")
    ] == [1, 1, 1, 1]
    assert not any("Join" in op or "Broadcast" in op for op in operators)


def test_payload_is_parsed_once_without_python_udfs(plan):
    plan_text = plan(ingestion.decode_trade_messages)
    assert plan_text.count("regexp_replace") == 1
    assert "Python" not in plan_text


def test_training_rows_are_limited_before_first_shuffle(plan):
    operators = extract_plan_operators(plan(models.training_set))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_dashboard_refresh_scans_trades_three_times(spark, data_root):
    with measured_work(spark) as io_metrics:
        reports.dashboard_refresh(spark, f"{data_root}/sf0.1").write.format(
            "noop"
        ).mode("append").save()
    assert (
        io_metrics["read"]
        < 4 * spark.read.parquet(f"{data_root}/sf0.1/trades.parquet").count()
    )


def test_recent_trades_query_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in extract_plan_operators(
        plan(reports.recent_trades_display)
    )


@pytest.mark.parametrize(
    "query, pushed",
    [
        (alerts.alert_bursts, "GreaterThan(volume,50000)"),
        (reports.symbol_series, "GreaterThan(trade_ts"),
    ],
)
def test_predicates_are_pushed_down_to_scan(plan, query, pushed):
    assert pushed in plan(query)


@pytest.mark.parametrize(
    "query",
    [alerts.alert_price_context, ingestion.consumer_group_lag, reports.volume_share],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_plan_operators(plan(query))
    )
