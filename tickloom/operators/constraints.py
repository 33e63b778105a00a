"""Trade table constraints: seven NOT NULL columns and a label that defaults to false."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import REQUIRED_FIELDS


def first_null_column() -> Column:
    """Return the name of the first required column that is null, or null if all are populated."""
    return F.expr(
        f"CASE {' '.join(f'WHEN {name} IS NULL THEN {name!r}' for name in REQUIRED_FIELDS)} END"
    )


def with_default_label(trades: DataFrame) -> DataFrame:
    """Add ``is_anomaly`` as false if the column is missing. Existing null labels are preserved."""
    return (
        trades
        if "is_anomaly" in trades.columns
        else trades.withColumn("is_anomaly", F.lit(False))
    )


def enforce_constraints(trades: DataFrame) -> DataFrame:
    """Apply the default label and add a check that fails the write if a required column is null."""
    null_column = first_null_column()
    null_error = F.raise_error(
        F.concat(F.lit("The trade table takes no null in "), null_column)
    )
    return with_default_label(trades).withColumn(
        "trade_id", F.nvl2(null_column, null_error, F.col("trade_id"))
    )
