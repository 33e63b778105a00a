"""Tests that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    make_arrival_metadata,
    at,
    create_df,
    generate_random_trades,
    collect_records,
    trade,
    values,
)
from tickloom.operators import estimates
from tickloom.schemas import FEED_SCHEMA, HISTORY_SCHEMA


def assert_is_quantile(estimate, population, pct):
    sorted_values = sorted(population)
    quantile = pct / 100
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + 0.001) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - 0.001) * len(sorted_values) - 1
    )


def test_trade_quantiles_are_observed_values_within_rank_error(spark):
    trades = [
        *generate_random_trades(30_000),
        trade("only", symbol="ONE", price="4656.61", volume=2**31 - 1),
    ]
    rows = collect_records(
        estimates.approx_trade_quantiles(create_df(spark, trades).repartition(5))
    )
    assert len(rows) == 15 * len({row["symbol"] for row in trades})
    for row in rows:
        population = [
            record[row["measure_name"]]
            for record in trades
            if record["symbol"] == row["symbol"]
        ]
        assert row["trade_count"] == len(population)
        assert_is_quantile(row["estimate"], population, row["pct"])


def test_latency_counts_are_exact_and_skip_null_created_at(spark):
    trades = [
        {**row, "created_at": at(3000 + i)}
        for i, row in enumerate(generate_random_trades(2_000))
    ]
    trades += [
        trade("exactly a second", 1, created_at=at(2)),
        trade("clock ahead", 9_000, created_at=at(8_000)),
    ]
    latencies_by_hour = defaultdict(list)
    for row in trades:
        latencies_by_hour[row["created_at"].replace(minute=0, second=0)].append(
            (row["created_at"] - row["trade_ts"]) // timedelta(microseconds=1)
        )
    rows = collect_records(
        estimates.approx_ingest_latency(
            create_df(spark, [*trades, trade("unknown")], HISTORY_SCHEMA)
        )
    )
    assert {row["hour_start"] for row in rows} == set(latencies_by_hour)
    for row in rows:
        latencies = latencies_by_hour[row["hour_start"]]
        assert (row["trade_count"], row["max_micros"]) == (
            len(latencies),
            max(latencies),
        )
        assert row["slow_trades"] == sum(latency > 1_000_000 for latency in latencies)
        for pct in (50, 95, 99):
            assert_is_quantile(row[f"p{pct}_micros"], latencies, pct)


def test_distinct_counts_merge_across_periods(spark, many_slices):
    feed = [
        {"arrived_at": at(i / 20), "trade_id": str(i % 45_000), "symbol": str(i // 700)}
        for i in range(60_000)
    ]
    rows = collect_records(
        estimates.approx_distinct_activity(create_df(spark, feed, FEED_SCHEMA)).orderBy(
            "period_start"
        )
    )
    assert len(rows) == 10
    for period, row in enumerate(rows):
        current, cumulative = (
            feed[6_000 * period : 6_000 * (period + 1)],
            feed[: 6_000 * (period + 1)],
        )
        exact_counts = [
            len({record[column] for record in records})
            for records in (current, cumulative)
            for column in ("trade_id", "symbol")
        ]
        assert list(row.values())[1:] == [
            6_000,
            *[pytest.approx(count, rel=0.05) for count in exact_counts],
        ]


def test_distinct_counts_ignore_nulls_but_include_empty_strings(spark):
    feed = [
        make_arrival_metadata(0),
        {**make_arrival_metadata(300), "trade_id": "", "symbol": ""},
        make_arrival_metadata(600),
    ]
    result = estimates.approx_distinct_activity(create_df(spark, feed, FEED_SCHEMA))
    assert values(result, *result.columns) == [
        (at(0), 1, 0, 0, 0, 0),
        (at(300), 1, 1, 1, 1, 1),
        (at(600), 1, 0, 0, 1, 1),
    ]
