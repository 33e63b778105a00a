"""Model maintenance: coverage, drift monitoring, threshold recalibration and selective retraining."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.money import mean_as_double
from tickloom.functions.times import utc_date
from tickloom.functions.zscores import exceeds_z_threshold
from tickloom.operators.detection import attach_model_params, is_pattern_anomaly
from tickloom.operators.forest import (
    ForestSettings,
    fit_isolation_forest,
    score_isolation_forest,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import with_row_number
from tickloom.operators.trade_audits import trades_per_symbol
from tickloom.operators.training import MIN_TRAINING_ROWS, training_set
from tickloom.schemas import BASELINE_FIELDS
from tickloom.session import materialize

# A model is stale when its z-score tests flag strictly more than this fraction of trades.
STALE_SHARE = 0.25


def _deviates_from_baseline() -> Column:
    return exceeds_z_threshold("price") | exceeds_z_threshold("volume")


def describe_forests(models: DataFrame) -> DataFrame:
    """Replace the ``trees`` column with tree, node and leaf counts and a checksum of the split values."""
    left_children = "flatten(trees.left_child)"
    splits = "flatten(trees.split_value)"
    internal_splits = f"zip_with({left_children}, {splits}, (child, split) -> IF(child = -1, 0D, abs(split)))"
    return models.selectExpr(
        "* EXCEPT (trees)",
        "size(trees) AS n_trees",
        f"bigint(size({left_children})) AS node_count",
        f"bigint(size({left_children}) - size(array_remove({left_children}, -1))) AS leaf_count",
        f"aggregate({internal_splits}, 0D, (total, split) -> total + split) AS split_sum",
    )


def model_coverage(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Classify each symbol with trades or a model as ``modelled``, ``unused``, ``trainable`` or ``too_few``."""
    symbols = trades_per_symbol(trades).join(
        models.select("symbol", "n_train"), "symbol", "full"
    )
    trade_count = F.coalesce("trade_count", F.lit(0))
    has_model = F.col("n_train").isNotNull()
    status = (
        F.when(has_model & (trade_count > 0), "modelled")
        .when(has_model, "unused")
        .when(trade_count >= MIN_TRAINING_ROWS, "trainable")
        .otherwise("too_few")
    )
    return with_row_number(
        materialize(symbols), "row_no", ["symbol"], as_type="int"
    ).select(
        "symbol",
        "row_no",
        trade_count.alias("trade_count"),
        "n_train",
        status.alias("status"),
    )


def model_drift(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Measure drift in mean price and volume per symbol and day, in standard deviations of the saved baseline."""
    trade_count = F.count("*")
    flagged_count = F.count_if(_deviates_from_baseline())
    means = {
        measure: mean_as_double(F.sum(measure), trade_count)
        for measure in ("price", "volume")
    }
    shifts = {
        measure: F.try_divide(
            mean - F.first(f"{measure}_mean"), F.first(f"{measure}_std")
        )
        for measure, mean in means.items()
    }
    return (
        attach_model_params(
            trades.select("symbol", "trade_ts", "price", "volume"),
            models,
            *BASELINE_FIELDS,
        )
        .groupBy("symbol", utc_date("trade_ts").alias("trade_day"))
        .agg(
            trade_count.alias("trade_count"),
            *[mean.alias(f"day_{measure}_mean") for measure, mean in means.items()],
            *[shift.alias(f"{measure}_shift") for measure, shift in shifts.items()],
            flagged_count.alias("flagged_trades"),
            (flagged_count > trade_count * STALE_SHARE).alias("is_stale"),
        )
    )


def recalibrated_thresholds(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Recalibrate each model's threshold to match its contamination rate on ``trades``.

    Models with too few trades keep their current threshold. The quantile is exact: scores are ranked
    across range partitions, and only the two adjacent to the quantile are kept for interpolation.
    """
    scored = score_isolation_forest(
        trades, models, params=["threshold", "contamination"]
    )
    # The hash is only a tie-breaker, so that equal scores can still be spread across partitions.
    tie_break = F.hash("trade_id").alias("tie_break")
    scores = materialize(
        scored.select(
            "symbol",
            "score",
            tie_break,
            "contamination",
            is_pattern_anomaly().alias("flagged"),
        )
    )
    counts = materialize(
        scores.groupBy("symbol").agg(
            F.count("*").alias("scored_trades"),
            F.count_if("flagged").alias("old_flagged"),
            (F.first("contamination") * (F.count("*") - 1)).alias("position"),
        )
    )
    ranked = lookup_join(
        with_row_number(scores, "rank", ["score", "tie_break"], ["symbol"]),
        counts,
        "symbol",
    )
    lower = F.min("score")
    upper = F.max("score")
    position = F.first("position")
    quantiles = (
        ranked.filter(
            (F.col("rank") - 1).between(F.floor("position"), F.ceil("position"))
        )
        .groupBy("symbol", "scored_trades", "old_flagged")
        .agg(
            (lower + (position - F.floor(position)) * (upper - lower)).alias("quantile")
        )
    )
    has_enough_trades = F.col("scored_trades") >= MIN_TRAINING_ROWS
    return models.join(quantiles, "symbol", "left").select(
        "symbol",
        F.zeroifnull("scored_trades").alias("scored_trades"),
        F.col("threshold").alias("old_threshold"),
        F.zeroifnull("old_flagged").alias("old_flagged"),
        F.when(has_enough_trades, F.col("quantile"))
        .otherwise(F.col("threshold"))
        .alias("new_threshold"),
    )


def refreshed_models(
    trades: DataFrame, models: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train missing models, retrain stale ones and return all models with an ``outcome`` column.

    New (``added``) and stale (``retrained``) models are fitted on the symbol's latest trades.
    All other models are returned unchanged (``kept``), without refitting.
    """
    recent_trades = training_set(trades, newest=True)
    with_baseline = recent_trades.join(
        models.select("symbol", *BASELINE_FIELDS), "symbol", "left"
    )
    flagged_count = F.count_if(_deviates_from_baseline()).over(
        Window.partitionBy("symbol")
    )
    needs_fit = F.col("price_mean").isNull() | (
        flagged_count > F.col("n_train") * STALE_SHARE
    )
    training_rows = (
        with_baseline.withColumn("needs_fit", needs_fit)
        .filter("needs_fit")
        .select(*recent_trades.columns)
    )
    fitted = materialize(fit_isolation_forest(training_rows, settings))

    outcome_lookup = models.select("symbol", F.lit("retrained").alias("outcome"))
    unchanged_models = models.join(
        fitted.select("symbol"), "symbol", "left_anti"
    ).withColumn("outcome", F.lit("kept"))
    upserted_models = fitted.join(outcome_lookup, "symbol", "left").fillna(
        "added", ["outcome"]
    )
    return upserted_models.unionByName(unchanged_models, allowMissingColumns=True)
