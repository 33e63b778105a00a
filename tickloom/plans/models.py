"""Queries for training and maintaining models: baselines, feature scalers and isolation forests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import detector
from tickloom.operators import (
    backtest,
    classifier,
    clipping,
    detection,
    training,
    upkeep,
)
from tickloom.schemas import BASELINE_FIELDS
from tickloom.session import materialize, new_workspace_path
from tickloom.sources.datasets import Dataset
from tickloom.sources.stores import ModelStore

HELD_OUT_FROM = datetime(2025, 2, 12, tzinfo=UTC)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades used to train each symbol's model."""
    return training.training_set(Dataset(spark, data_dir).trades())


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of price and volume over each symbol's training set."""
    return training.baseline_stats(training_set(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades more than three standard deviations from their symbol's baseline."""
    baselines = materialize(baseline_stats(spark, data_dir))
    return detection.zscore_outliers(
        Dataset(spark, data_dir).trades(), baselines
    ).select(*detection.OUTLIER_FIELDS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each trade's features using its symbol's training set statistics."""
    return training.standardized_history(Dataset(spark, data_dir).trades())


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines with iterative sigma clipping, repeating until no outliers remain."""
    return clipping.clipped_baselines(Dataset(spark, data_dir).trades())


def walk_forward_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the z-score checks, retraining baselines nightly."""
    return backtest.walk_forward_zscores(Dataset(spark, data_dir).trades())


def label_classifier(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train a classifier on trades before ``held_out_from`` and predict labels for the holdout set."""
    return classifier.predict_label_probabilities(
        Dataset(spark, data_dir).trades(), held_out_from
    )


def train_anomaly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the anomaly models, returning one row per model."""
    models = detector.train(
        Dataset(spark, data_dir).trades(), f"{new_workspace_path(spark)}/models"
    ).rows
    return upkeep.describe_forests(models).select(
        "symbol",
        "n_train",
        "sample_size",
        "n_trees",
        *BASELINE_FIELDS,
        "threshold",
        "flagged_rows",
    )


def train_and_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then score the full trade history."""
    return detector.train_and_score(
        Dataset(spark, data_dir).trades(), f"{new_workspace_path(spark)}/models"
    ).rows


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the models twice, then reload them and add forest summary statistics."""
    models = Dataset(spark, data_dir).models()
    store = ModelStore(spark, f"{new_workspace_path(spark)}/models")
    store.save(models)
    store.save(models)
    return upkeep.describe_forests(store.load()).select(
        *[
            "symbol",
            "n_train",
            "contamination",
            "sample_size",
            "threshold",
            *BASELINE_FIELDS,
        ],
        *[
            "feature_mean",
            "feature_scale",
            "n_trees",
            "node_count",
            "leaf_count",
            "split_sum",
        ],
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols have a model, have enough trades to train one, or have an unused model."""
    dataset = Dataset(spark, data_dir)
    return upkeep.model_coverage(dataset.trades(), dataset.models())


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by comparing each day's trades with the saved baselines."""
    dataset = Dataset(spark, data_dir)
    return upkeep.model_drift(dataset.trades(), dataset.models())


def recalibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate a copy of the saved models and return the old and new thresholds."""
    dataset = Dataset(spark, data_dir)
    return detector.recalibrate(
        dataset.trades(),
        dataset.location("symbol_models"),
        f"{new_workspace_path(spark)}/models",
    )


def refresh_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the model store by adding missing models and retraining stale ones."""
    dataset = Dataset(spark, data_dir)
    models = detector.refresh_models(
        dataset.trades(),
        dataset.location("symbol_models"),
        f"{new_workspace_path(spark)}/models",
    )
    return upkeep.describe_forests(models).select(
        "symbol", "outcome", "n_train", "n_trees", *BASELINE_FIELDS, "threshold"
    )
