"""Computation and per-symbol standardisation of the detector's thirteen features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import rolling
from tickloom.functions.times import utc_hour, utc_minute
from tickloom.operators.forest_tasks import CONSTANT_DEVIATION
from tickloom.operators.slices import IS_OVERLAP_COL, SLICE_COL, Slices
from tickloom.schemas import FEATURES, EVENT_TIME_ORDER

SHORT_FRAME, LONG_FRAME = 5, 10

# The number of preceding trades that can influence a trade's features.
LOOKBACK_ROWS = LONG_FRAME - 1

_NULLABLE_FEATURES = (
    "price_change",
    "price_volatility",
    "volume_change",
    "volume_ratio",
    "price_deviation_from_ma",
)


def sort_order(order_by: Sequence[str], newest_first: bool = False) -> list[Column]:
    """Build ascending or descending sort expressions for ``order_by``, always with nulls first."""
    return [
        F.desc_nulls_first(name) if newest_first else F.asc_nulls_first(name)
        for name in order_by
    ]


def time_of_day() -> dict[str, Column]:
    return {"trade_hour": utc_hour("trade_ts"), "trade_minute": utc_minute("trade_ts")}


def _rolling_features(series: WindowSpec) -> dict[str, Column]:
    """Build the rolling features over ``series``, a window of one symbol's ordered trades."""
    return {
        "price_change": rolling.price_change(series),
        "price_volatility": rolling.price_volatility(series, LONG_FRAME),
        "volume_change": rolling.volume_change(series),
        "volume_ma": rolling.volume_ma(series, LONG_FRAME),
        "price_ma_5": rolling.price_moving_average(series, SHORT_FRAME),
        "price_ma_10": rolling.price_moving_average(series, LONG_FRAME),
    }


def with_features(
    trades: DataFrame,
    series: WindowSpec,
    name: str = "features",
    **column_updates: Column,
) -> DataFrame:
    """Add the thirteen features as a struct. Each partition of ``series`` must fit in one task.

    Undefined values default to 0. ``column_updates`` replace columns of ``trades`` in the same window pass.
    """
    derived_features = {
        **time_of_day(),
        "volume_ratio": rolling.volume_ratio(F.col("volume_ma")),
        "price_deviation_from_ma": rolling.price_deviation_from_ma(
            F.col("price_ma_10")
        ),
    }
    casts_sql = ", ".join(f"double({feature}) AS {feature}" for feature in FEATURES)
    return (
        trades.withColumns(_rolling_features(series) | column_updates)
        .withColumns(derived_features)
        .withColumns(
            {
                feature: rolling.replace_non_finite_with_zero(feature)
                for feature in _NULLABLE_FEATURES
            }
        )
        .select(*trades.columns, F.expr(f"struct({casts_sql}) AS {name}"))
    )


def with_training_features(training_set: DataFrame) -> DataFrame:
    """Add features using one window partition per symbol, which is safe as training rows per symbol are bounded."""
    return with_features(
        training_set, Window.partitionBy("symbol").orderBy(*EVENT_TIME_ORDER)
    )


def feature_list(name: str = "features") -> Column:
    """Convert a feature struct to an array in the order the model expects."""
    return F.expr(f"array({name}.*)")


def trade_features(
    trades: DataFrame,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
    newest_first: bool = False,
) -> DataFrame:
    """Add a ``features`` struct to every trade, computed over its symbol's trades sorted by ``order_by``.

    To handle skew, trades are shuffled once into evenly sized slices that overlap by the lookback rows, so a
    hot symbol is spread across tasks in proportion to its row count.
    """
    overlap = {"after" if newest_first else "before": LOOKBACK_ROWS}
    slices = Slices.of(trades, ["symbol", *order_by], **overlap)
    sliced_trades = slices.gather(slices.assign(trades))
    features_df = with_features(
        sliced_trades,
        Window.partitionBy("symbol", SLICE_COL).orderBy(
            *sort_order(order_by, newest_first)
        ),
    )
    return features_df.filter(~F.col(IS_OVERLAP_COL)).drop(SLICE_COL, IS_OVERLAP_COL)


def scaler_aggregates() -> list[Column]:
    """Aggregate ``features`` into ``feature_mean`` and ``feature_scale`` (population standard deviation) arrays."""
    means_sql = ", ".join(f"avg(features.{name})" for name in FEATURES)
    stddevs_sql = ", ".join(f"stddev_pop(features.{name})" for name in FEATURES)
    return [
        F.expr(f"array({means_sql})").alias("feature_mean"),
        F.expr(
            f"transform(array({stddevs_sql}), d -> IF(d < {CONSTANT_DEVIATION}, 1D, d))"
        ).alias("feature_scale"),
    ]


def standardize_features(features_df: DataFrame) -> DataFrame:
    """Standardise ``features`` using each row's ``feature_mean`` and ``feature_scale``, then drop those two columns."""
    scaled_sql = ", ".join(
        f"(features.{name} - feature_mean[{index}]) / feature_scale[{index}] AS {name}"
        for index, name in enumerate(FEATURES)
    )
    return features_df.withColumn("features", F.expr(f"struct({scaled_sql})")).drop(
        "feature_mean", "feature_scale"
    )
