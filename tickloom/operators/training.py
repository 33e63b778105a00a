"""Model training on trade history: training sets, baselines, scalers and isolation forests for all symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.money import mean_as_double
from tickloom.operators.features import (
    scaler_aggregates,
    standardize_features,
    trade_features,
    with_training_features,
)
from tickloom.operators.forest import ForestSettings, fit_isolation_forest
from tickloom.operators.joins import lookup_join
from tickloom.operators.listings import newest_first
from tickloom.operators.ordered import top_n_per_key
from tickloom.operators.trade_audits import trades_per_symbol
from tickloom.schemas import FEATURES, METRIC_INPUT_FIELDS, EVENT_TIME_ORDER
from tickloom.session import materialize

MAX_TRAINING_ROWS = 1000
MIN_TRAINING_ROWS = 20


def training_set(
    trades: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    min_rows: int = MIN_TRAINING_ROWS,
    newest: bool = False,
) -> DataFrame:
    """Select the oldest (or ``newest``) ``max_rows`` trades for each symbol with at least ``min_rows``.

    ``row_no`` numbers each symbol's rows from oldest to newest and ``n_train`` is their count. Labels are ignored.
    """
    order_by = newest_first() if newest else EVENT_TIME_ORDER
    selected = top_n_per_key(
        trades.select("trade_id", *METRIC_INPUT_FIELDS), ["symbol"], order_by, max_rows
    )
    with_counts = selected.withColumn(
        "n_train", F.max("row_no").over(Window.partitionBy("symbol"))
    )
    row_no = F.col("n_train") + 1 - F.col("row_no") if newest else F.col("row_no")
    return with_counts.filter(F.col("n_train") >= min_rows).select(
        "trade_id",
        "symbol",
        row_no.alias("row_no"),
        "n_train",
        "trade_ts",
        "price",
        "volume",
        "total_value",
    )


def untrainable_symbols(
    trades: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return symbols with too few trades to train a model."""
    return trades_per_symbol(trades).filter(F.col("trade_count") < min_rows)


def baseline_stats(training_rows: DataFrame) -> DataFrame:
    """Compute the row count and the mean and sample standard deviation of price and volume per symbol.

    A constant column yields exactly its value as the mean and exactly 0 as the standard deviation,
    which the z-score tests rely on.
    """
    aggregates = [F.count("*").cast("int").alias("n_train")]
    for measure in ("price", "volume"):
        stddev = F.when(F.min(measure) == F.max(measure), 0.0).otherwise(
            F.stddev_samp(measure)
        )
        aggregates.append(
            mean_as_double(F.sum(measure), F.count("*")).alias(f"{measure}_mean")
        )
        aggregates.append(stddev.alias(f"{measure}_std"))
    return training_rows.groupBy("symbol").agg(*aggregates)


def train_models(
    trades: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a model on the oldest trades of each symbol with enough history."""
    return fit_isolation_forest(training_set(trades), settings)


def standardized_history(trades: DataFrame) -> DataFrame:
    """Standardize features for all trades of each trainable symbol, fitting its scaler on training rows only."""
    sort_key = F.struct(*EVENT_TIME_ORDER)
    scalers = (
        with_training_features(training_set(trades))
        .groupBy("symbol")
        .agg(*scaler_aggregates(), F.max(sort_key).alias("last_trained"))
    )
    features_df = trade_features(trades.select("trade_id", *METRIC_INPUT_FIELDS))
    return standardize_features(
        lookup_join(features_df, materialize(scalers), "symbol")
    ).select(
        "trade_id",
        "symbol",
        (sort_key <= F.col("last_trained")).alias("in_training"),
        *[F.col(f"features.{name}").alias(f"scaled_{name}") for name in FEATURES],
    )
