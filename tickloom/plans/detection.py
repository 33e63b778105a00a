"""Queries for feature engineering, anomaly detection with saved models, and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import detector
from tickloom.operators import detection, evaluation, features, forest
from tickloom.operators.trade_audits import busiest_symbol
from tickloom.plans.ingestion import history_with_backlog
from tickloom.session import materialize, new_workspace_path
from tickloom.sources.datasets import Dataset
from tickloom.streaming import alerts as streaming_alerts
from tickloom.streaming import detector as streaming
from tickloom.streaming.runner import await_all


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen features for each stored trade."""
    features_df = features.trade_features(Dataset(spark, data_dir).trades())
    return features_df.select("trade_id", "symbol", "trade_ts", "features.*")


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade with its symbol's saved isolation forest."""
    dataset = Dataset(spark, data_dir)
    scored = forest.score_isolation_forest(dataset.trades(), dataset.models())
    return scored.select(
        "trade_id",
        "symbol",
        "score",
        detection.is_pattern_anomaly().alias("is_outlier"),
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pattern, price and volume anomalies in the full trade history."""
    dataset = Dataset(spark, data_dir)
    return detector.scan_history(
        dataset.trades(), dataset.location("symbol_models")
    ).rows


def unmodelled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded symbols that the detector skips because they have no model."""
    dataset = Dataset(spark, data_dir)
    return detection.unmodelled_symbols(dataset.trades(), dataset.models())


def _detect_all_anomalies(dataset: Dataset) -> DataFrame:
    return detection.detect_anomalies(dataset.trades(), dataset.models()).select(
        *detection.FINDING_FIELDS
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per symbol and overall."""
    return detection.anomaly_counts(_detect_all_anomalies(Dataset(spark, data_dir)))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five latest anomalies, with per-symbol and overall counts."""
    return detection.anomaly_report(
        materialize(_detect_all_anomalies(Dataset(spark, data_dir)))
    )


def analyze_recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the latest 100 trades across all symbols, computing features newest first."""
    dataset = Dataset(spark, data_dir)
    return detector.analyze_recent(
        dataset.trades(), dataset.location("symbol_models"), newest_first=True
    ).findings


def analyze_symbol_trades(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Detect anomalies in one symbol's latest 100 trades, computing features newest first.

    ``symbol`` defaults to the most frequently traded symbol that has a model.
    """
    dataset = Dataset(spark, data_dir)
    if symbol is None:
        symbol = busiest_symbol(dataset.trades(), among=dataset.models())
    return detector.analyze_recent(
        dataset.trades(), dataset.location("symbol_models"), symbol, newest_first=True
    ).findings


def analyze_every_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each modelled symbol's latest 100 trades, computing features oldest first."""
    dataset = Dataset(spark, data_dir)
    return detection.analyze_every_symbol(dataset.trades(), dataset.models())


def ingest_and_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message backlog into a copy of the trade history and detect anomalies in the new trades."""
    dataset = Dataset(spark, data_dir)
    merged = history_with_backlog(dataset)
    is_new = F.col("is_new")
    return detector.scan_new_trades(
        merged.filter(is_new), merged.filter(~is_new), dataset.location("symbol_models")
    ).rows


def detector_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each anomaly test against the producer's labels, per symbol."""
    dataset = Dataset(spark, data_dir)
    return evaluation.detector_label_agreement(dataset.trades(), dataset.models())


def zscore_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged trades and false negatives for each candidate z-score threshold."""
    dataset = Dataset(spark, data_dir)
    return evaluation.zscore_threshold_sweep(dataset.trades(), dataset.models())


def scoring_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare isolation forest predictions for features computed oldest first and newest first."""
    dataset = Dataset(spark, data_dir)
    return evaluation.scoring_order_impact(dataset.trades(), dataset.models())


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed and return the published z-score alerts."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    feed = dataset.stream("trade_feed")
    models_path = dataset.location("symbol_models")
    target = f"{workspace}/alerts"
    await_all(
        streaming_alerts.stream_zscore_alerts(
            feed, models_path, target, f"{workspace}/checkpoint"
        )
    )
    return streaming_alerts.read_alerts(
        spark, target, streaming_alerts.ZSCORE_ALERT_SCHEMA
    )


def stream_trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed and return features computed in arrival order."""
    workspace = new_workspace_path(spark)
    feed = Dataset(spark, data_dir).stream("trade_feed")
    target = f"{workspace}/features"
    await_all(streaming.stream_trade_features(feed, target, f"{workspace}/checkpoint"))
    return streaming.open_features_table(spark, target).read().drop("arrived_at")


def stream_detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed and return the detected pattern, price and volume anomalies."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    feed = dataset.stream("trade_feed")
    models_path = dataset.location("symbol_models")
    target = f"{workspace}/findings"
    await_all(
        streaming.stream_detect_anomalies(
            feed, models_path, target, f"{workspace}/checkpoint"
        )
    )
    return streaming.open_findings_table(spark, target).read().drop("arrived_at")
