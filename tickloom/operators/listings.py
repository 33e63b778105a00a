"""Trade-level dashboard queries: recent trades and chart series. Ties are broken by trade id."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import display
from tickloom.operators.filters import filter_labelled, filter_lookback, filter_symbol
from tickloom.operators.ordered import global_top_n, top_n_per_key, with_row_number
from tickloom.schemas import EVENT_TIME_ORDER

RECENT_LIMIT = 100

# Table sizes available in the dashboard.
ROW_LIMITS = (50, 100, 200, 500)


def newest_first(order_by: Sequence[str] = EVENT_TIME_ORDER) -> list[Column]:
    return [F.desc(name) for name in order_by]


def recent_trades(trades: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Return the latest trades across all symbols, with a 1-based ``row_no`` as the first column."""
    return global_top_n(trades, newest_first(), limit).select("row_no", *trades.columns)


def recent_symbol_trades(
    trades: DataFrame, symbol: str, limit: int = RECENT_LIMIT
) -> DataFrame:
    """Return the latest trades for one symbol."""
    return recent_trades(filter_symbol(trades, symbol), limit)


def recent_trades_per_symbol(trades: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Return the latest trades for each symbol, numbered within the symbol."""
    return top_n_per_key(trades, ["symbol"], newest_first(), limit).select(
        "row_no", *trades.columns
    )


def recent_labelled_trades(
    trades: DataFrame, limits: Sequence[int] = ROW_LIMITS
) -> DataFrame:
    """Return labelled anomalies among the latest trades for each ``row_limit``. Limits apply before filtering."""
    labelled = filter_labelled(recent_trades(trades, max(limits)))
    return labelled.select(
        F.explode(F.lit(list(limits))).alias("row_limit"), "*"
    ).filter("row_no <= row_limit")


def symbol_series(
    trades: DataFrame,
    hours: float | None = None,
    as_of: datetime | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Return trades within the lookback, with a per-symbol ``point_no`` and anomalies flagged as ``highlighted``.

    Pass the number of trades within the lookback as ``row_count``, if known, to avoid an extra scan.
    """
    in_lookback = filter_lookback(trades, hours, as_of)
    points = with_row_number(
        in_lookback, "point_no", EVENT_TIME_ORDER, ["symbol"], row_count=row_count
    )
    return points.withColumn("highlighted", F.coalesce("is_anomaly", F.lit(False)))


def format_report(numbered_trades: DataFrame) -> DataFrame:
    """Format the amounts and labels of numbered trades for display."""
    return numbered_trades.select(
        "row_no",
        "trade_id",
        "trade_ts",
        "symbol",
        "trade_type",
        display.price_text("price").alias("price_text"),
        display.format_count("volume").alias("volume_text"),
        display.value_text("total_value").alias("value_text"),
        display.format_anomaly_label(F.col("is_anomaly")).alias("anomaly_text"),
    )
