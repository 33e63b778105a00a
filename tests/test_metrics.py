"""Tests for windowed metrics, metric audits, and late-arriving trades."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_feed_row,
    create_df,
    generate_random_trades,
    collect_records,
    trade,
    values,
)
from tickloom.functions.money import rounded_mean
from tickloom.operators import lateness, metric_audits, metrics
from tickloom.schemas import FEED_SCHEMA, METRIC_MEASURES, METRIC_SCHEMA

BOUNDARY_TRADES = [
    trade("t1", 0, "AAA", "100.00", 100),
    trade("t2", 59.999999, "AAA", "100.01", 200),
    trade("t3", 60, "AAA", "110.00", 50_000),
    trade("t4", 90, "BBB", "380.00", 50_001),
    trade("t5", 105, "BBB", "381.00", 300),
]


def test_tumbling_window_includes_start_and_excludes_end(spark):
    result = metrics.tumbling_metrics(create_df(spark, BOUNDARY_TRADES))
    assert values(result, "window_start", "symbol", *METRIC_MEASURES) == [
        (at(0), "AAA", Decimal("100.01"), 100, Decimal("100.01"), 300, 2, 30_002),
        (at(60), "AAA", 110, 110, 110, 50_000, 1, 5_500_000),
        (at(60), "BBB", Decimal("380.50"), 380, 381, 50_301, 2, 19_114_680),
    ]


def test_pre_epoch_window_start_rounds_down(spark):
    seconds = -at(0).timestamp() - 0.5
    assert values(
        metrics.tumbling_metrics(create_df(spark, [trade(1, seconds)])), "window_start"
    ) == [at(seconds - 59.5)]


@pytest.mark.parametrize(
    "total, count, mean",
    [
        ("0.03", 2, "0.02"),
        ("-0.03", 2, "-0.02"),
        ("-0.01", 3, "0.00"),
        ("1004999999999.99", 10**12, "1.00"),
    ],
)
def test_mean_rounds_half_away_from_zero_without_double_rounding(
    spark, total, count, mean
):
    rounded = rounded_mean(F.lit(Decimal(total)).cast("decimal(31,2)"), F.lit(count))
    assert spark.range(1).select(rounded).first()[0] == Decimal(mean)


@pytest.mark.parametrize("seconds, slide", [(300, 60), (90, 60), (60, 60)])
def test_sliding_window_metrics_match_brute_force(spark, seconds, slide):
    trades = generate_random_trades(150, symbols=["AAA"], span_seconds=900)
    expected = []
    for start in range(-600, 960, slide):
        window_trades = [
            row for row in trades if at(start) <= row["trade_ts"] < at(start + seconds)
        ]
        if window_trades:
            expected.append(
                (
                    at(start),
                    at(start + seconds),
                    len(window_trades),
                    sum(row["volume"] for row in window_trades),
                )
            )
    result = metrics.sliding_metrics(create_df(spark, trades), seconds, slide)
    assert (
        values(result, "window_start", "window_end", "trade_count", "total_volume")
        == expected
    )


def test_price_bars_break_timestamp_ties_by_trade_id(spark):
    trades = [
        trade("b", 0, price="2"),
        trade("B", 0, price="1"),
        trade("a", 9, price="4"),
        trade("Z", 9, price="3"),
    ]
    assert values(
        metrics.price_bars(create_df(spark, trades)), "open_price", "close_price"
    ) == [(1, 4)]


def make_metrics_row(start, symbol="AAA", minutes=1, **overrides):
    defaults = dict(
        zip(
            METRIC_MEASURES,
            [Decimal(100), Decimal(100), Decimal(100), 100, 1, Decimal(10_000)],
        )
    )
    return {
        "window_start": at(start),
        "window_end": at(start + 60 * minutes),
        "symbol": symbol,
        **defaults,
        **overrides,
    }


def test_rollups_weight_by_trade_count_and_skip_invalid_rows(spark):
    stored_metrics = [
        make_metrics_row(0, avg_price=Decimal("1.00"), trade_count=3),
        make_metrics_row(3600, avg_price=Decimal("1.02")),
        make_metrics_row(60, minutes=5),
        make_metrics_row(120, total_value=None),
        make_metrics_row(180, trade_count=0),
    ]
    result = metrics.metrics_rollup(create_df(spark, stored_metrics, METRIC_SCHEMA))
    assert values(result, "grain", "window_count", "avg_price") == [
        ("day", 2, Decimal("1.01")),
        ("hour", 1, Decimal("1.00")),
        ("hour", 1, Decimal("1.02")),
    ]


def test_reconciliation_reports_all_four_statuses(spark):
    trades = create_df(spark, [trade(minute, 60 * minute) for minute in range(3)])
    stored_metrics = [
        make_metrics_row(0),
        make_metrics_row(60, min_price=None),
        make_metrics_row(120, minutes=5),
        make_metrics_row(180),
    ]
    result = metric_audits.metrics_reconciliation(
        trades, create_df(spark, stored_metrics, METRIC_SCHEMA)
    )
    statuses = [status for _, status in values(result, "window_start", "status")]
    assert statuses == ["equal", "differs", "missing", "orphan"]


def test_outage_spans_midnight_and_ends_at_minute_with_metrics_or_no_trades(
    spark, many_slices
):
    trades = [
        trade(minute, 60 * minute, f"S{minute % 2}") for minute in [-2, -1, 0, 1, 2, 4]
    ]
    stored_metrics = [
        make_metrics_row(60, "OTHER", trade_count=None),
        make_metrics_row(-120, minutes=5),
    ]
    result = metric_audits.metrics_outages(
        create_df(spark, trades), create_df(spark, stored_metrics, METRIC_SCHEMA)
    )
    assert values(result, *result.columns) == [
        (at(-120), at(60), 3, 3, 2),
        (at(120), at(180), 1, 1, 1),
        (at(240), at(300), 1, 1, 1),
    ]


@pytest.fixture
def late_feed(spark, many_slices):
    events = [(10, 0), (64.999999, 0), (50, 0), (65, 1), (52, 0), (60, 1), (30, 2)]
    rows = [
        make_feed_row(offset, seconds, partition)
        for offset, (seconds, partition) in enumerate(events)
    ]
    return create_df(spark, rows, FEED_SCHEMA)


def test_trade_is_late_once_stream_time_is_five_seconds_past_window_end(late_feed):
    assert values(lateness.late_trades(late_feed), "msg_offset", "stream_time") == [
        (4, at(65)),
        (6, at(65)),
    ]


def test_open_window_is_tracked_per_partition(late_feed):
    result = lateness.late_policy_comparison(late_feed)
    assert values(result, *result.columns) == [
        (at(0), "AAA", 4, 2, 2),
        (at(60), "AAA", 3, 3, 5),
    ]


def test_lateness_sweep_returns_one_row_per_allowance_even_for_empty_feed(
    spark, late_feed
):
    assert values(
        lateness.lateness_allowance_sweep(late_feed, [0, 5, 15]), "dropped_trades"
    ) == [0, 2, 3]
    [row] = collect_records(
        lateness.lateness_allowance_sweep(create_df(spark, [], FEED_SCHEMA), [5])
    )
    assert list(row.values()) == [5, 0, 0, 0, 0]
