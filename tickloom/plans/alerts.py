"""Queries for rule-based alerts: high-volume trades and price band breaches."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import alerts, trade_audits
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import Dataset
from tickloom.streaming import alerts as streaming
from tickloom.streaming.runner import await_all


def high_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-volume alerts for the stored trade history."""
    return alerts.high_volume_alerts(Dataset(spark, data_dir).trades())


def alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's alerts into bursts."""
    return alerts.alert_bursts(Dataset(spark, data_dir).trades())


def alert_price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its symbol's trade count and mean price in the five minutes before and after."""
    return alerts.alert_price_context(Dataset(spark, data_dir).trades())


def price_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price band breaches for each tracked stock."""
    dataset = Dataset(spark, data_dir)
    return trade_audits.price_band_breaches(
        dataset.trades(), dataset.read("tracked_stocks")
    )


def stream_high_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed and return the published high-volume alerts."""
    workspace = new_workspace_path(spark)
    feed = Dataset(spark, data_dir).stream("trade_feed")
    target = f"{workspace}/alerts"
    await_all(
        streaming.stream_high_volume_alerts(feed, target, f"{workspace}/checkpoint")
    )
    return streaming.read_alerts(spark, target, streaming.VOLUME_ALERT_SCHEMA)


def stream_alerts_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed and join alerts to their symbol's metrics for finalized one-minute windows."""
    workspace = new_workspace_path(spark)
    feed = Dataset(spark, data_dir).stream("trade_feed")
    target = f"{workspace}/alerts"
    await_all(
        streaming.stream_alerts_with_metrics(feed, target, f"{workspace}/checkpoint")
    )
    return streaming.open_enriched_alerts_table(spark, target).read()
