"""Measure the exact impact of late trades on windowed aggregations, using a recorded feed of complete trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators.metrics import WINDOW_SECONDS, assign_open_window, assign_window
from tickloom.operators.ordered import running_max, with_running_aggregates
from tickloom.schemas import MESSAGE_ID_FIELDS, ARRIVAL_ORDER

ALLOWED_LATENESS_SECONDS = 5
CANDIDATE_LATENESS_SECONDS = (0, 1, 5, 15, 60, 300)


def _with_stream_time(feed: DataFrame, window_seconds: int) -> DataFrame:
    """Add each trade's window and ``stream_time``, the maximum event time across the stream when it arrives.

    The maximum includes the trade's own event time. This cannot make it late, as it always precedes the window end.
    """
    return assign_window(
        with_running_aggregates(
            feed, ARRIVAL_ORDER, stream_time=running_max(F.col("trade_ts"))
        ),
        window_seconds,
    )


def _is_late(lateness_seconds: int) -> Column:
    return F.expr(
        f"unix_micros(stream_time) - unix_micros(window_end) >= {lateness_seconds * MICROS_PER_SECOND}"
    )


def late_trades(
    feed: DataFrame,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return the trades that arrived after their window closed."""
    return (
        _with_stream_time(feed, window_seconds)
        .filter(_is_late(lateness_seconds))
        .select(
            *MESSAGE_ID_FIELDS,
            "trade_id",
            "symbol",
            "trade_ts",
            "volume",
            "window_end",
            "stream_time",
        )
    )


def late_policy_comparison(
    feed: DataFrame,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count trades per window and symbol with late trades included, dropped, or reassigned to the open window."""
    keys = ["window_start", "symbol"]
    by_event_time = _with_stream_time(feed, window_seconds).select(
        *keys,
        F.lit(True).alias("is_own"),
        (~_is_late(lateness_seconds)).alias("is_on_time"),
    )
    by_open_window = assign_open_window(feed, window_seconds).select(
        *keys, F.lit(True).alias("is_open")
    )
    return (
        by_event_time.unionByName(by_open_window, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if("is_own").alias("true_count"),
            F.count_if("is_on_time").alias("on_time_count"),
            F.count_if("is_open").alias("open_window_count"),
        )
    )


def lateness_allowance_sweep(
    feed: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute dropped trades, dropped volume and affected windows for each lateness threshold in one pass."""
    window_aggs, threshold_exprs = [], []
    for threshold in thresholds:
        trades_col = f"trades_{threshold}"
        volume_col = f"volume_{threshold}"
        window_aggs.append(F.count_if(_is_late(threshold)).alias(trades_col))
        window_aggs.append(
            F.sum(F.when(_is_late(threshold), F.col("volume"))).alias(volume_col)
        )
        threshold_exprs.append(
            f"""struct(
            {threshold} AS allowance_seconds, sum(trades) AS all_trades, sum({trades_col}) AS dropped_trades,
            sum({volume_col}) AS dropped_volume, count_if({trades_col} > 0) AS affected_windows)"""
        )
    return (
        _with_stream_time(feed, window_seconds)
        .groupBy("window_start", "symbol")
        .agg(F.count("*").alias("trades"), *window_aggs)
        .agg(F.array(*map(F.expr, threshold_exprs)).alias("sweep"))
        .select(F.inline("sweep"))
        .fillna(0)
    )
