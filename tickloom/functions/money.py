"""Exact arithmetic on monetary amounts with two decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = Decimal("0.01")


def to_cents(amount_col: str) -> Column:
    return F.expr(f"bigint({amount_col} * 100)")


def notional_value() -> Column:
    """Return price times volume. The result is exact for all valid trade prices and volumes."""
    return (F.col("price") * F.col("volume")).cast("decimal(20,2)")


def mean_as_double(total: Column, count: Column) -> Column:
    """Return the double nearest to ``total / count``, so the mean of identical prices equals that price."""
    return F.try_divide((total * 100).cast("double"), count * 100.0)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents in a single step, with ties away from zero.

    Decimal division rounds to a fixed scale first, which can shift the mean of a large group by a cent.
    """
    abs_mean_cents = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    return (
        F.when(total < 0, -abs_mean_cents).otherwise(abs_mean_cents) * F.lit(CENT)
    ).cast("decimal(10,2)")
