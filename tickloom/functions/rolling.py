"""Rolling price and volume metrics over an ordered window of one symbol's trades.

Window frames are row-based, include the current row and may be partial. Means use integer sums, so they
are independent of summation order and are exactly 0 when the values cancel. Undefined results are null.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.money import to_cents


def _last(window_spec: WindowSpec, window_size: int) -> WindowSpec:
    return window_spec.rowsBetween(1 - window_size, 0)


def _pct_change(col_name: str, window_spec: WindowSpec) -> Column:
    value = F.col(col_name).cast("double")
    return F.try_divide(value, F.lag(value).over(window_spec)) - 1


def price_change(window_spec: WindowSpec) -> Column:
    """Return the fractional change from the previous price."""
    return _pct_change("price", window_spec)


def volume_change(window_spec: WindowSpec) -> Column:
    """Return the fractional change from the previous volume."""
    return _pct_change("volume", window_spec)


def price_volatility(window_spec: WindowSpec, window_size: int = 10) -> Column:
    """Return the sample standard deviation of price over the last ``window_size`` rows."""
    return F.stddev_samp(to_cents("price")).over(_last(window_spec, window_size)) / 100


def price_moving_average(window_spec: WindowSpec, window_size: int = 10) -> Column:
    """Return the moving average of price over the last ``window_size`` rows."""
    frame = _last(window_spec, window_size)
    return F.try_divide(
        F.sum(to_cents("price")).over(frame), F.count("price").over(frame) * 100
    )


def volume_ma(window_spec: WindowSpec, window_size: int = 10) -> Column:
    """Return the moving average of volume over the last ``window_size`` rows."""
    return F.avg("volume").over(_last(window_spec, window_size))


def volume_ratio(mean_volume: Column) -> Column:
    """Return the ratio of volume to its moving average."""
    return F.try_divide(F.col("volume"), mean_volume)


def price_deviation_from_ma(mean_price: Column) -> Column:
    """Return the signed relative deviation of price from its moving average."""
    return F.try_divide(F.col("price").cast("double") - mean_price, mean_price)


def replace_non_finite_with_zero(col_name: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"IF(abs({col_name}) < double('infinity'), {col_name}, 0D)")
