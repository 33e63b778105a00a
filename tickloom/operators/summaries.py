"""Dashboard aggregates: per-symbol summaries, market-wide metrics and market shares."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import display
from tickloom.functions.money import mean_as_double
from tickloom.functions.times import as_utc
from tickloom.functions.totals import merge_summary_total_aggs, summary_total_aggs
from tickloom.operators.filters import filter_lookback, lookback_start
from tickloom.operators.joins import grand_total
from tickloom.operators.ordered import with_row_number
from tickloom.session import materialize

# Lookback periods available in the dashboard, in hours; 0 means all data.
LOOKBACK_HOURS = (0, 1, 3, 6, 12, 24)

SUMMARY_MEASURES = (
    "trade_count",
    "avg_price",
    "min_price",
    "max_price",
    "total_volume",
    "total_value",
    "anomaly_count",
    "last_trade",
)


def symbol_totals(trades: DataFrame, *keys: str) -> DataFrame:
    """Compute mergeable totals by ``keys`` and symbol. Every report in this module derives from these."""
    return trades.groupBy(*keys, "symbol").agg(*summary_total_aggs())


def merge_symbol_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys, "symbol").agg(*merge_summary_total_aggs())


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Replace ``price_sum`` with the unrounded ``avg_price``."""
    mean = mean_as_double(F.col("price_sum"), F.col("trade_count"))
    return totals.withColumn("price_sum", mean).withColumnRenamed(
        "price_sum", "avg_price"
    )


def ranked_summary(
    totals: DataFrame, *keys: str, row_count: int | None = None
) -> DataFrame:
    """Build the summary table from materialized totals, adding a ``value_rank`` by descending traded value."""
    ranked = with_row_number(
        totals, "value_rank", [-F.col("total_value"), "symbol"], keys, "int", row_count
    )
    return with_mean_price(ranked)


def aggregate_market_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute market-wide metrics. With no trades, the trade and symbol counts are 0 and other measures are null."""
    market = totals.groupBy(*keys).agg(
        *merge_summary_total_aggs(), F.count("symbol").alias("active_symbols")
    )
    return with_mean_price(market).select(
        *keys,
        F.coalesce("trade_count", F.lit(0)).alias("total_trades"),
        "total_volume",
        "total_value",
        "avg_price",
        "active_symbols",
        "anomaly_count",
        F.col("last_trade").alias("last_update"),
    )


def symbol_summary(
    trades: DataFrame, hours: float | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Summarize trades per symbol within the lookback, ranked by traded value."""
    return ranked_summary(
        materialize(symbol_totals(filter_lookback(trades, hours, as_of)))
    )


def overall_metrics(
    trades: DataFrame, hours: float | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Return one row of market-wide metrics for the lookback."""
    return aggregate_market_totals(symbol_totals(filter_lookback(trades, hours, as_of)))


def symbol_summary_by_lookback(
    trades: DataFrame,
    as_of: datetime | None = None,
    lookbacks: Sequence[int] = LOOKBACK_HOURS,
) -> DataFrame:
    """Compute :func:`symbol_summary` for multiple lookbacks in one scan."""
    return ranked_summary(
        materialize(_totals_by_lookback(trades, as_of, lookbacks)), "lookback_hours"
    )


def overall_metrics_by_lookback(
    trades: DataFrame,
    as_of: datetime | None = None,
    lookbacks: Sequence[int] = LOOKBACK_HOURS,
) -> DataFrame:
    """Compute :func:`overall_metrics` for multiple lookbacks in one scan, including lookbacks with no trades."""
    all_lookbacks = trades.sparkSession.range(1).select(
        F.explode(F.lit(list(lookbacks))).alias("lookback_hours")
    )
    totals = _totals_by_lookback(trades, as_of, lookbacks).unionByName(
        all_lookbacks, allowMissingColumns=True
    )
    return aggregate_market_totals(totals, "lookback_hours")


def _totals_by_lookback(
    trades: DataFrame, as_of: datetime | None, lookbacks: Sequence[int]
) -> DataFrame:
    """Aggregate each trade once in its shortest matching lookback, then roll the totals up to enclosing lookbacks."""
    now = as_utc(as_of)
    sorted_lookbacks = sorted(lookbacks, key=lambda hours: (hours == 0, hours))
    shortest_index = F.lit(len(sorted_lookbacks))
    for index, hours in reversed(list(enumerate(sorted_lookbacks[:-1], start=1))):
        shortest_index = F.when(
            F.col("trade_ts") > F.lit(lookback_start(hours, now)), index
        ).otherwise(shortest_index)
    in_lookback = filter_lookback(trades, sorted_lookbacks[-1], now).withColumn(
        "shortest", shortest_index
    )
    enclosing_lookbacks = F.slice(
        F.lit(sorted_lookbacks), F.col("shortest"), len(sorted_lookbacks)
    )
    replicated = symbol_totals(in_lookback, "shortest").withColumn(
        "lookback_hours", F.explode(enclosing_lookbacks)
    )
    return merge_symbol_totals(replicated, "lookback_hours")


def with_market_counts(summary: DataFrame) -> DataFrame:
    """Add the market-wide ``all_trades`` and ``active_symbols`` counts to every summary row."""
    return summary.withColumns(
        {
            "all_trades": grand_total(summary, "trade_count"),
            "active_symbols": summary.agg(F.count("*")).scalar(),
        }
    )


def volume_share(trades: DataFrame) -> DataFrame:
    """Compute each symbol's share of total volume and value, or null where the market total is 0."""
    totals = materialize(
        symbol_totals(trades).select("symbol", "total_volume", "total_value")
    )
    return totals.withColumns(
        {
            f"{measure}_share": F.try_divide(
                F.col(column).cast("double"), grand_total(totals, column).cast("double")
            )
            for measure, column in [
                ("volume", "total_volume"),
                ("value", "total_value"),
            ]
        }
    )


def summary_display(trades: DataFrame) -> DataFrame:
    """Format the per-symbol summary and market-wide totals for display."""
    summary = materialize(
        with_mean_price(symbol_totals(trades)).drop("anomaly_count", "last_trade")
    )
    return summary.select(
        "symbol",
        display.price_text("avg_price").alias("avg_text"),
        display.price_text("min_price").alias("min_text"),
        display.price_text("max_price").alias("max_text"),
        display.format_count("total_volume").alias("volume_text"),
        display.value_text("total_value").alias("value_text"),
        display.format_count(grand_total(summary, "trade_count")).alias(
            "all_trades_text"
        ),
        display.format_count(grand_total(summary, "total_volume")).alias(
            "all_volume_text"
        ),
        display.format_whole_dollars(grand_total(summary, "total_value")).alias(
            "all_value_text"
        ),
    )
