"""Row filters on trades. All are pushed down to the Parquet scan and also support streaming input."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import as_utc
from tickloom.schemas import METRIC_INPUT_FIELDS


def lookback_start(
    hours: float | None, as_of: datetime | None = None
) -> datetime | None:
    """Return the time ``hours`` before ``as_of`` (default: now), or ``None`` (unbounded) if ``hours`` is 0 or None."""
    return as_utc(as_of) - timedelta(hours=hours) if hours else None


def filter_lookback(
    trades: DataFrame, hours: float | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Keep trades strictly after the lookback start. There is no upper bound, so future-dated trades are included."""
    start = lookback_start(hours, as_of)
    return trades.filter(F.col("trade_ts") > F.lit(start)) if start else trades


def filter_symbol(trades: DataFrame, symbol: str | None) -> DataFrame:
    """Keep trades that match ``symbol`` exactly, including case and whitespace."""
    return trades.filter(F.col("symbol") == F.lit(symbol))


def filter_labelled(trades: DataFrame) -> DataFrame:
    """Keep trades that the publisher labelled as anomalies."""
    return trades.filter(F.col("is_anomaly"))


def filter_complete(trades: DataFrame, *extra_required_cols: str) -> DataFrame:
    """Drop rows of an unvalidated feed with a null in any metric or feature input, or in ``extra_required_cols``."""
    return trades.filter(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in (*METRIC_INPUT_FIELDS, *extra_required_cols)
        )
    )
