"""Price, volume and value metrics per symbol and time window. Windows are epoch-aligned and end-exclusive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.money import rounded_mean
from tickloom.functions.times import DAY, HOUR, MINUTE, add_seconds, floor_time
from tickloom.functions.totals import merge_total_aggs, trade_total_aggs
from tickloom.operators.ordered import running_max, with_running_aggregates
from tickloom.schemas import METRIC_KEY, METRIC_MEASURES, EVENT_TIME_ORDER

WINDOW_SECONDS = MINUTE
SLIDING_WINDOW_SECONDS = 5 * MINUTE
ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}


def assign_window(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    time_col: Column | str = "trade_ts",
) -> DataFrame:
    """Add the ``window_start`` and ``window_end`` of the tumbling window containing ``time_col``."""
    start = floor_time(time_col, window_seconds)
    return trades.withColumns(
        {"window_start": start, "window_end": add_seconds(start, window_seconds)}
    )


def aggregate_window_totals(windowed: DataFrame) -> DataFrame:
    """Compute mergeable totals per window and symbol from trades already assigned to windows."""
    return windowed.groupBy(*METRIC_KEY).agg(*trade_total_aggs())


def merge_window_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*METRIC_KEY).agg(*merge_total_aggs())


def totals_to_metrics(totals: DataFrame) -> DataFrame:
    """Convert totals to the metrics table schema. The average price is not volume-weighted."""
    return totals.select(
        *METRIC_KEY,
        rounded_mean(F.col("price_sum"), F.col("trade_count")).alias("avg_price"),
        "min_price",
        "max_price",
        "total_volume",
        F.col("trade_count").cast("int"),
        F.col("total_value").cast("decimal(20,2)"),
    )


def tumbling_metrics(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute metrics for each symbol and tumbling window with at least one trade."""
    return totals_to_metrics(
        aggregate_window_totals(assign_window(trades, window_seconds))
    )


def sliding_metrics(
    trades: DataFrame,
    window_seconds: int = SLIDING_WINDOW_SECONDS,
    slide_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute metrics over sliding windows.

    Trades are pre-aggregated once into the largest panes that do not cross a window boundary. Only the pane
    totals are then replicated to the windows that contain them.
    """
    panes = aggregate_window_totals(
        assign_window(trades, math.gcd(window_seconds, slide_seconds))
    )
    windowed = panes.withColumn(
        "window",
        F.window(
            "window_start", f"{window_seconds} seconds", f"{slide_seconds} seconds"
        ),
    )
    return totals_to_metrics(merge_window_totals(flatten_window(windowed)))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` struct with ``window_start`` and ``window_end``."""
    return df.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def assign_open_window(
    trades: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Assign each trade to the window that is open in its topic partition when it is consumed.

    The open window contains the maximum event time seen so far, so late trades are assigned to a later window.
    ``trades`` is read more than once. ``tie_breaks`` allows duplicates of a message to span multiple tasks.
    """
    order_by = ["msg_offset", *tie_breaks]
    with_stream_time = with_running_aggregates(
        trades, order_by, ["partition_id"], _clock=running_max(F.col("trade_ts"))
    )
    return assign_window(with_stream_time, window_seconds, "_clock").drop("_clock")


def arrival_order_metrics(
    trades: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute metrics that count late trades in the currently open window instead of dropping them."""
    return totals_to_metrics(
        aggregate_window_totals(assign_open_window(trades, window_seconds))
    )


def window_totals(metrics: DataFrame) -> DataFrame:
    """Count market-wide trades and active symbols per window."""
    return metrics.groupBy("window_start", "window_end").agg(
        F.sum("trade_count").alias("total_trades"), F.count("*").alias("symbol_count")
    )


def filter_by_window_duration(
    metrics: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the metrics whose window duration is exactly ``window_seconds``."""
    return metrics.filter(
        F.col("window_end") == add_seconds("window_start", window_seconds)
    )


def metrics_rollup(metrics: DataFrame) -> DataFrame:
    """Roll up complete one-minute metrics to hourly and daily grains in a single aggregation."""
    minute_metrics = (
        filter_by_window_duration(metrics)
        .dropna(subset=METRIC_MEASURES)
        .filter(F.col("trade_count") > 0)
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("window_start", seconds).alias("period_start"),
        )
        for grain, seconds in ROLLUP_GRAINS.items()
    ]
    trade_count = F.sum("trade_count")
    return (
        minute_metrics.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "symbol")
        .agg(
            F.count("*").alias("window_count"),
            trade_count.alias("trade_count"),
            rounded_mean(
                F.sum(F.col("avg_price") * F.col("trade_count")), trade_count
            ).alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("total_value").alias("total_value"),
        )
    )


def price_bars(trades: DataFrame, bar_seconds: int = 5 * MINUTE) -> DataFrame:
    """Downsample trades to open/high/low/close (OHLC) bars per symbol for charting."""
    sort_key = F.struct(*EVENT_TIME_ORDER)
    return trades.groupBy(
        "symbol", floor_time("trade_ts", bar_seconds).alias("bar_start")
    ).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("trade_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )
