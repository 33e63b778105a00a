"""Reconcile a stored metrics table against the stored trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, add_seconds, floor_time
from tickloom.operators.joins import lookup_join
from tickloom.operators.metrics import tumbling_metrics, filter_by_window_duration
from tickloom.operators.ordered import with_row_number
from tickloom.schemas import METRIC_MEASURES
from tickloom.session import materialize


def metrics_reconciliation(trades: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Classify the stored metrics for each minute and symbol as ``missing``, ``orphan``, ``equal`` or ``differs``."""
    keys = ["window_start", "symbol"]
    measures = F.struct(*METRIC_MEASURES)
    joined = (
        filter_by_window_duration(stored_metrics, MINUTE)
        .select(*keys, measures.alias("stored"))
        .join(
            tumbling_metrics(trades, MINUTE).select(*keys, measures.alias("actual")),
            keys,
            "full",
        )
    )
    stored, actual = F.col("stored"), F.col("actual")
    status = (
        F.when(stored.isNull(), "missing")
        .when(actual.isNull(), "orphan")
        .when(stored == actual, "equal")
        .otherwise("differs")
    )
    return joined.select(
        *keys,
        status.alias("status"),
        stored["trade_count"].cast("bigint").alias("stored_count"),
        actual["trade_count"].cast("bigint").alias("actual_count"),
        (stored["total_volume"] - actual["total_volume"]).alias("volume_gap"),
        (stored["total_value"] - actual["total_value"])
        .cast("decimal(26,2)")
        .alias("value_gap"),
    )


def metrics_outages(trades: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes that have trades but no stored one-minute metrics for any symbol."""
    covered = (
        filter_by_window_duration(stored_metrics, MINUTE)
        .select(F.col("window_start").alias("minute"))
        .distinct()
    )
    trade_counts = materialize(
        trades.groupBy(floor_time("trade_ts", MINUTE).alias("minute"), "symbol").count()
    )
    missing_minutes = materialize(
        trade_counts.select("minute").distinct().join(covered, "minute", "left_anti")
    )
    # Gaps and islands: the minute minus its row number is constant within a run, so it serves as the run id.
    runs = with_row_number(missing_minutes, "minute_no", ["minute"]).select(
        "minute", (F.unix_seconds("minute") - F.col("minute_no") * MINUTE).alias("run")
    )
    return (
        lookup_join(trade_counts, runs, "minute")
        .groupBy("run")
        .agg(
            F.min("minute").alias("outage_start"),
            add_seconds(F.max("minute"), MINUTE).alias("outage_end"),
            F.count_distinct("minute").alias("minute_count"),
            F.sum("count").alias("trade_count"),
            F.count_distinct("symbol").alias("symbol_count"),
        )
        .drop("run")
    )
