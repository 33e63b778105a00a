"""Partial aggregates (totals) over trades that can be merged losslessly.

Window metrics, summaries and their incremental variants all aggregate trades into partial totals, merge
them, and compute the mean price only in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTALS_SCHEMA = (
    "trade_count bigint, price_sum decimal(25,2), min_price decimal(10,2), max_price decimal(10,2), "
    "total_volume bigint, total_value decimal(25,2)"
)
SUMMARY_TOTALS_SCHEMA = f"{TOTALS_SCHEMA}, anomaly_count bigint, last_trade timestamp"


def trade_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute totals from trades."""
    return _to_columns(
        "count(*) AS trade_count",
        "sum(CAST(price AS decimal(15,2))) AS price_sum",
        "min(price) AS min_price",
        "max(price) AS max_price",
        "sum(volume) AS total_volume",
        "sum(total_value) AS total_value",
    )


def merge_total_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return _to_columns(
        "sum(trade_count) AS trade_count",
        "CAST(sum(price_sum) AS decimal(25,2)) AS price_sum",
        "min(min_price) AS min_price",
        "max(max_price) AS max_price",
        "sum(total_volume) AS total_volume",
        "CAST(sum(total_value) AS decimal(25,2)) AS total_value",
    )


def summary_total_aggs() -> list[Column]:
    """Return :func:`trade_total_aggs` plus the labelled anomaly count and the latest trade timestamp."""
    return trade_total_aggs() + _to_columns(
        "count_if(is_anomaly) AS anomaly_count", "max(trade_ts) AS last_trade"
    )


def merge_summary_total_aggs() -> list[Column]:
    return merge_total_aggs() + _to_columns(
        "sum(anomaly_count) AS anomaly_count", "max(last_trade) AS last_trade"
    )


def _to_columns(*expressions: str) -> list[Column]:
    return [F.expr(expression) for expression in expressions]
