"""Tests for dashboard reports, alerts and audits, using hand-built trades."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrival_metadata,
    assert_same_table,
    at,
    make_feed_row,
    create_df,
    generate_trades_df,
    measured_work,
    generate_random_trades,
    collect_records,
    trade,
    values,
)
from tickloom.functions import display
from tickloom.jobs.dashboard import (
    DashboardSettings,
    LiveDashboard,
    apply_daily_loads,
    refresh_dashboard,
    run_dashboard_loop,
    open_saved_panels,
)
from tickloom.operators import alerts, listings, summaries, topic_audits, trade_audits
from tickloom.schemas import (
    COMMIT_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    TRACKED_STOCK_SCHEMA,
)
from tickloom.sources.stores import SummaryStore
from tickloom.sources.tables import TradeTable

DAY = 86_400


def test_lookback_has_exclusive_lower_bound_and_no_upper_bound(spark):
    trades = create_df(
        spark,
        [trade("edge", -3600), trade("inside", -3599.999999), trade("future", 7200)],
    )
    result = summaries.overall_metrics_by_lookback(trades, at(0), [0, 1, 3])
    assert values(result, "lookback_hours", "total_trades") == [(0, 3), (1, 2), (3, 3)]
    assert values(
        summaries.overall_metrics(trades, 1, at(0).replace(tzinfo=None)), "total_trades"
    ) == [2]


def test_empty_lookback_has_zero_counts_and_null_measures(spark):
    [row] = collect_records(
        summaries.overall_metrics_by_lookback(
            create_df(spark, [trade(1)]), at(DAY), [1]
        )
    )
    assert {column: value for column, value in row.items() if value is not None} == {
        "lookback_hours": 1,
        "total_trades": 0,
        "active_symbols": 0,
    }


def test_value_rank_breaks_ties_by_symbol_code_point(spark, many_slices):
    tied_trades = [trade(symbol, symbol=symbol) for symbol in ["a", "Ä", "B", ""]]
    summary = summaries.symbol_summary(
        create_df(spark, [*tied_trades, trade(1, symbol="z", volume=101)])
    )
    assert values(summary, "value_rank", "symbol") == list(
        enumerate(["z", "", "B", "a", "Ä"], start=1)
    )


def test_shares_are_null_when_market_total_is_zero(spark):
    trades = create_df(
        spark,
        [
            trade(1, symbol="A", price="3", volume=5),
            trade(2, symbol="B", price="1", volume=-5),
        ],
    )
    assert values(summaries.volume_share(trades), "volume_share", "value_share") == [
        (None, -0.5),
        (None, 1.5),
    ]


def test_labelled_trades_are_filtered_after_limit(spark):
    labels = [True, True, None, True, False]
    trades = create_df(
        spark,
        [
            trade(seconds, seconds, is_anomaly=label)
            for seconds, label in enumerate(labels)
        ],
    )
    assert values(
        listings.recent_labelled_trades(trades, [1, 3, 4]), "row_limit", "row_no"
    ) == [(3, 2), (4, 2), (4, 4)]


def test_double_formatting_matches_python(spark):
    prices = [2.675, 0.125, 0.005, 0.015, -0.001, 1234.5, -1234.565, 0.5, 1.5, -0.4]
    numbers = [*prices, 2.0**53 + 2, -1.2345678901234568e21]
    formatted = spark.range(1).select(F.explode(F.lit(numbers)).alias("number"))
    formatted = formatted.select(
        display.price_text("number"), display.format_whole_dollars(F.col("number"))
    ).collect()
    assert [price for price, _ in formatted[: len(prices)]] == [
        f"${price:.2f}" for price in prices
    ]
    assert [whole_dollars for _, whole_dollars in formatted] == [
        f"${number:,.0f}" for number in numbers
    ]


def test_report_formats_signs_thousands_separators_and_labels(spark):
    trades = [
        trade(1, price="1234.50", volume=-1234, is_anomaly=True),
        trade(2, price="0.37", is_anomaly=None),
    ]
    report = listings.format_report(listings.recent_trades(create_df(spark, trades)))
    assert values(
        report, "row_no", "price_text", "volume_text", "value_text", "anomaly_text"
    ) == [
        (1, "$0.37", "100", "$37.00", "No"),
        (2, "$1234.50", "-1,234", "$-1,523,373.00", "\u26a0\ufe0f Yes"),
    ]


def test_empty_dashboard_has_only_overall_panel(spark):
    panels = refresh_dashboard(create_df(spark, [])).as_panels()
    assert values(
        panels, "panel", "trade_count", "active_symbols", "anomaly_count"
    ) == [("overall", 0, 0, None)]


def test_dashboard_on_date_partitioned_table_matches_dataframe_input(spark, tmp_path):
    trades = create_df(
        spark,
        [*generate_random_trades(200, span_seconds=5 * DAY), trade("ahead", 9 * DAY)],
    )
    table = TradeTable(spark, str(tmp_path))
    table.load_history(trades)
    settings = DashboardSettings(hours=30, symbol="", limit=20, labelled_only=True)
    reports = refresh_dashboard(table, settings, at(5 * DAY))
    assert set(values(reports.series, "symbol")) == {""}
    assert set(values(reports.recent, "is_anomaly")) == {True}
    assert_same_table(
        reports.as_panels(),
        refresh_dashboard(trades, settings, at(5 * DAY)).as_panels(),
    )


def test_dashboard_loop_reads_trades_appended_between_refreshes(spark, tmp_path):
    table = TradeTable(spark, f"{tmp_path}/trades")
    panels = open_saved_panels(spark, f"{tmp_path}/panels")
    pending_trades = [make_feed_row(2, 20), make_feed_row(1, 10)]

    def append_next_trade():
        table.append_trades(create_df(spark, [pending_trades.pop()], FEED_SCHEMA))
        return bool(pending_trades)

    run_dashboard_loop(table, panels, interval_seconds=0, keep_going=append_next_trade)
    assert values(panels.read_all().filter("panel = 'overall'"), "trade_count") == [
        1,
        2,
    ]


def test_live_refresh_reads_only_changed_partitions_and_matches_full_refresh(
    spark, tmp_path
):
    table = TradeTable(spark, str(tmp_path))
    settings = DashboardSettings(hours=96, limit=2)
    table.load_history(generate_trades_df(spark, 0, 50_000))
    table.append_trades(
        create_df(
            spark,
            [make_feed_row(-n, -n * 3_600) for n in (1, 2)] + [make_feed_row(1, DAY)],
            FEED_SCHEMA,
        )
    )
    dashboard = LiveDashboard(table, settings)
    dashboard.refresh(at(3.5 * DAY))

    table.append_trades(
        create_df(spark, [make_feed_row(2, DAY, symbol="S0")], FEED_SCHEMA)
    )
    refresh_time = at(4 * DAY - 5_000)
    with measured_work(spark) as io_metrics:
        reports = dashboard.refresh(refresh_time)
    assert 0 < io_metrics["read"] < 50_000
    assert_same_table(
        reports.as_panels(),
        refresh_dashboard(table, settings, refresh_time).as_panels(),
    )
    table.append_trades(
        create_df(spark, [make_feed_row(3, DAY, volume=10**9)], FEED_SCHEMA)
    )
    assert values(dashboard.refresh(refresh_time).series, "trade_id") == [
        "t-1",
        "t1",
        "t3",
    ]


def test_incremental_summary_includes_new_trades_for_already_processed_day(
    spark, tmp_path
):
    summary_store, stored_trades = SummaryStore(spark, str(tmp_path)), []
    for insert_times in ([at(DAY)], [at(DAY), at(DAY + 5), at(2 * DAY)], [], [None]):
        stored_trades += [
            trade(len(stored_trades) + n, price=n + 1, created_at=ts)
            for n, ts in enumerate(insert_times)
        ]
        trades = create_df(spark, stored_trades, HISTORY_SCHEMA)
        history = apply_daily_loads(trades, summary_store)
        assert_same_table(
            summary_store.read(), summaries.symbol_summary(trades).drop("value_rank")
        )
    assert values(history, "trade_count") == [1, 4, 5]
    for _ in range(2):
        new_trades = create_df(
            spark, [trade("new", created_at=at(2 * DAY + 1))], HISTORY_SCHEMA
        )
        assert values(apply_daily_loads(new_trades, summary_store), "trade_count") == [
            1,
            4,
            6,
        ]


def test_alert_burst_continues_across_gap_of_exactly_five_minutes(spark):
    event_times = [-299, 1, 1, 301, 601.000001]
    trades = [
        trade(trade_id, seconds, volume=50_001)
        for trade_id, seconds in enumerate(event_times)
    ]
    result = alerts.alert_bursts(
        create_df(spark, [*trades, trade("no alert", 450, volume=50_000)])
    )
    assert values(result, "first_alert", "alert_count") == [
        (at(-299), 4),
        (at(601.000001), 1),
    ]


def test_alert_price_context_matches_brute_force(spark, many_slices):
    trades = generate_random_trades(500)
    rows = collect_records(alerts.alert_price_context(create_df(spark, trades)))
    assert len(rows) == sum(row["volume"] > 50_000 for row in trades) > 0
    for row in rows:
        gap_price_pairs = [
            (
                (other["trade_ts"] - row["trade_ts"]).total_seconds(),
                float(other["price"]),
            )
            for other in trades
            if other["symbol"] == row["symbol"]
        ]
        for side, sign in [("before", -1), ("after", 1)]:
            prices = [price for gap, price in gap_price_pairs if 0 < sign * gap <= 300]
            assert row[f"trades_{side}"] == len(prices)
            assert row[f"mean_price_{side}"] == (
                pytest.approx(sum(prices) / len(prices)) if prices else None
            )


def test_price_band_bounds_are_inclusive_and_untraded_stocks_are_retained(spark):
    tracked_stocks = [
        {"symbol": "AAA", "base_price": Decimal("10.00")},
        {"symbol": "IDLE", "base_price": Decimal(1)},
    ]
    trades = [
        trade(price, price=price) for price in ["13.00", "13.01", "7.00", "6.99", "-1"]
    ]
    trades.append(trade("misspelt", symbol="aaa"))
    result = trade_audits.price_band_breaches(
        create_df(spark, trades), create_df(spark, tracked_stocks, TRACKED_STOCK_SCHEMA)
    )
    assert values(result, "symbol", "trade_count", "above_band", "below_band") == [
        ("AAA", 5, 1, 2),
        ("IDLE", 0, 0, 0),
    ]


def test_consumer_lag_counts_messages_from_latest_committed_offset(spark):
    committed_offsets = [
        ("a", 0, 40, 1),
        ("a", 0, 5, 2),
        ("a", 0, 15, 2),
        ("b", 0, 20, 1),
        ("b", 7, 3, 1),
    ]
    commits = [
        {
            "group_name": group,
            "partition_id": partition,
            "next_offset": offset,
            "committed_at": at(seconds),
        }
        for group, partition, offset, seconds in committed_offsets
    ]
    arrivals = [
        make_arrival_metadata(10),
        make_arrival_metadata(20),
        make_arrival_metadata(20),
        make_arrival_metadata(30),
        make_arrival_metadata(1, partition=1),
    ]
    messages = create_df(spark, arrivals, MESSAGE_SCHEMA)
    result = topic_audits.consumer_group_lag(
        create_df(spark, commits, COMMIT_SCHEMA), messages
    )
    assert values(result, *result.columns) == [
        ("a", 0, 15, 2, at(20)),
        ("a", 1, None, 0, None),
        ("a", 7, None, 0, None),
        ("b", 0, 20, 2, at(20)),
        ("b", 1, None, 0, None),
        ("b", 7, 3, 0, None),
    ]


def test_duplicate_trade_id_audit_distinguishes_retries_from_conflicts(spark):
    feed = [
        make_feed_row(1, 0, trade_id="retry", is_anomaly=None),
        make_feed_row(2, 0, 1, trade_id="retry", is_anomaly=None),
        make_feed_row(3, 0, trade_id="conflict", is_anomaly=None),
        make_feed_row(4, 0, trade_id="conflict"),
        make_feed_row(5, 0, trade_id="Conflict"),
    ]
    result = topic_audits.repeated_trade_ids(create_df(spark, feed, FEED_SCHEMA))
    assert values(result, "trade_id", "version_count", "partition_count") == [
        ("conflict", 2, 1),
        ("retry", 1, 2),
    ]
