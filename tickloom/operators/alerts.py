"""High-volume alerts, alert bursts, and the trading activity around each alert."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.money import mean_as_double
from tickloom.functions.times import MICROS_PER_SECOND, MINUTE, add_seconds, floor_time
from tickloom.operators.ordered import running_sum, with_running_aggregates

HIGH_VOLUME_THRESHOLD = 50_000
HIGH_VOLUME_REASON = "High Volume"


def is_high_volume(threshold: int = HIGH_VOLUME_THRESHOLD) -> Column:
    return F.col("volume") > threshold


def high_volume_alerts(
    trades: DataFrame, threshold: int = HIGH_VOLUME_THRESHOLD
) -> DataFrame:
    """Return one alert per trade with volume strictly above ``threshold``. Supports batch and streaming input."""
    return trades.filter(is_high_volume(threshold)).select(
        "trade_ts",
        "symbol",
        "price",
        "volume",
        F.lit(HIGH_VOLUME_REASON).alias("reason"),
    )


def alert_bursts(
    trades: DataFrame,
    threshold: int = HIGH_VOLUME_THRESHOLD,
    gap_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Sessionize each symbol's alerts into bursts, with at most ``gap_seconds`` between consecutive alerts.

    Alerts in the same time bucket of that length always share a burst, so they are pre-aggregated. The input
    to the window that merges buckets then scales with the time range rather than the number of alerts.
    """
    buckets = (
        trades.filter(is_high_volume(threshold))
        .groupBy("symbol", floor_time("trade_ts", gap_seconds).alias("period"))
        .agg(
            F.min("trade_ts").alias("first_alert"),
            F.max("trade_ts").alias("last_alert"),
            F.count("*").alias("alert_count"),
            F.sum("volume").alias("total_volume"),
            F.sum("total_value").alias("total_value"),
            F.max("volume").alias("peak_volume"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("period")
    starts_new_burst = F.col("first_alert") > add_seconds(
        F.lag("last_alert").over(symbol_window), gap_seconds
    )
    return (
        buckets.withColumn("follows_a_pause", starts_new_burst)
        .withColumn("burst", F.count_if("follows_a_pause").over(symbol_window))
        .groupBy("symbol", "burst")
        .agg(
            F.min("first_alert").alias("first_alert"),
            F.max("last_alert").alias("last_alert"),
            F.sum("alert_count").alias("alert_count"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("total_value").cast("decimal(25,2)").alias("total_value"),
            F.max("peak_volume").alias("peak_volume"),
        )
        .drop("burst")
    )


def alert_price_context(
    trades: DataFrame,
    threshold: int = HIGH_VOLUME_THRESHOLD,
    span_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Return each alert with its symbol's trade count and mean price in the ``span_seconds`` before and after it.

    A range join would pair every alert with every nearby trade. Instead, each alert adds probe rows that read the
    symbol's running totals at the four interval boundaries. Each interval's total is the difference of two probes.
    """
    span_micros = span_seconds * MICROS_PER_SECOND
    # A probe covers trades strictly before it. Trades at the alert's exact timestamp are excluded from both intervals.
    intervals = {"before": (-span_micros, 0), "after": (1, span_micros + 1)}
    probe_offsets = [offset for bounds in intervals.values() for offset in bounds]
    offset = F.col("offset")
    is_trade = F.col("offset").isNull()
    # Each trade emits one row with a null offset. Alerts also emit one row per probe.
    offsets = F.when(
        is_high_volume(threshold), F.lit([None, *probe_offsets])
    ).otherwise(F.lit([None]))
    probe_totals = with_running_aggregates(
        trades.withColumn("offset", F.explode(offsets)),
        [F.unix_micros("trade_ts") + F.zeroifnull(offset), is_trade, "trade_id"],
        ["symbol"],
        trades=running_sum(is_trade.cast("int")),
        price_sum=running_sum(F.when(is_trade, F.col("price")).otherwise(0)),
    ).filter(~is_trade)

    def sum_between(total_col: str, start: int, end: int) -> Column:
        return F.sum(
            F.when(offset == end, F.col(total_col)).when(
                offset == start, -F.col(total_col)
            )
        )

    aggregates = []
    for side, (start, end) in intervals.items():
        count = sum_between("trades", start, end)
        aggregates.append(count.alias(f"trades_{side}"))
        aggregates.append(
            mean_as_double(sum_between("price_sum", start, end), count).alias(
                f"mean_price_{side}"
            )
        )
    return probe_totals.groupBy(
        "trade_id", "symbol", "trade_ts", "price", "volume"
    ).agg(*aggregates)
