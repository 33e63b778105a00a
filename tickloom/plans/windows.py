"""Queries for batch and streaming window metrics, and the impact of late-arriving trades."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs import store
from tickloom.operators import lateness, metric_audits, metrics
from tickloom.operators.filters import filter_complete
from tickloom.operators.messages import decode_trades
from tickloom.schemas import METRIC_FIELDS
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import Dataset
from tickloom.sources.tables import MetricsTable
from tickloom.streaming import windows
from tickloom.streaming.ingest import stream_ingest
from tickloom.streaming.replay import replay_with_restarts
from tickloom.streaming.runner import await_all
from tickloom.streaming.throughput import measuring

STOPPED_AT = datetime(2025, 2, 14, 0, 0, 3, tzinfo=UTC)

# Starts a streaming query, given the input feed, metrics table path and checkpoint path.
WindowJob = Callable[[DataFrame, str, str], StreamingQuery]


def tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price range, mean price, volume and value in one-minute tumbling windows."""
    return metrics.tumbling_metrics(Dataset(spark, data_dir).trades())


def sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol metrics in five-minute windows that slide every minute."""
    return metrics.sliding_metrics(Dataset(spark, data_dir).trades())


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count market-wide trades and active symbols per minute."""
    return metrics.window_totals(tumbling_metrics(spark, data_dir))


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the metrics table from the stored trades."""
    dataset = Dataset(spark, data_dir)
    table = MetricsTable(spark, f"{new_workspace_path(spark)}/stock_metrics")
    table.load_history(dataset.read("stock_metrics"))
    return store.backfill_window_metrics(dataset.trades(), table)


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored one-minute metrics against the stored trades."""
    dataset = Dataset(spark, data_dir)
    return metric_audits.metrics_reconciliation(
        dataset.trades(), dataset.read("stock_metrics")
    )


def metrics_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that have trades but no metrics."""
    dataset = Dataset(spark, data_dir)
    return metric_audits.metrics_outages(
        dataset.trades(), dataset.read("stock_metrics")
    )


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored one-minute metrics to hourly and daily grain."""
    return metrics.metrics_rollup(Dataset(spark, data_dir).read("stock_metrics"))


def _read_complete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete(Dataset(spark, data_dir).read("trade_feed"))


def arrival_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute metrics from the recorded feed, assigning late trades to their partition's open window."""
    return metrics.arrival_order_metrics(_read_complete_feed(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late trades that the event-time job drops."""
    return lateness.late_trades(_read_complete_feed(spark, data_dir))


def late_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade counts under both late-data policies with the true counts, per minute and symbol."""
    return lateness.late_policy_comparison(_read_complete_feed(spark, data_dir))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate allowed lateness would drop."""
    return lateness.lateness_allowance_sweep(_read_complete_feed(spark, data_dir))


def _run_metrics_job(
    job: WindowJob, feed: DataFrame, initial_metrics: DataFrame | None = None
) -> DataFrame:
    """Run ``job`` to completion and return its metrics table, optionally seeded with ``initial_metrics``."""
    workspace = new_workspace_path(feed.sparkSession)
    target_path = f"{workspace}/stock_metrics"
    table = MetricsTable(feed.sparkSession, target_path)
    if initial_metrics is not None:
        table.load_history(initial_metrics)
    await_all(job(feed, target_path, f"{workspace}/checkpoint"))
    return table.read().select(*METRIC_FIELDS)


def _run_metrics_job_with_restart(
    job: WindowJob, recorded_feed: DataFrame, stopped_at: datetime
) -> DataFrame:
    """Replay ``recorded_feed`` through ``job`` with a restart at ``stopped_at`` and return the new metrics table."""
    workspace = new_workspace_path(recorded_feed.sparkSession)
    target_path = f"{workspace}/stock_metrics"
    replay_with_restarts(
        recorded_feed,
        [stopped_at],
        workspace,
        lambda feed: job(feed, target_path, f"{workspace}/checkpoint"),
    )
    return (
        MetricsTable(recorded_feed.sparkSession, target_path)
        .read()
        .select(*METRIC_FIELDS)
    )


def stream_tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's closed one-minute windows into a copy of the metrics table."""
    dataset = Dataset(spark, data_dir)
    return _run_metrics_job(
        windows.stream_tumbling_metrics,
        dataset.stream("trade_feed"),
        dataset.read("stock_metrics"),
    )


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's closed five-minute sliding windows to a new metrics table."""
    return _run_metrics_job(
        windows.stream_sliding_metrics, Dataset(spark, data_dir).stream("trade_feed")
    )


def stream_unique_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by trade ID and write one-minute metrics to a new table."""
    return _run_metrics_job(
        windows.stream_unique_trade_metrics,
        Dataset(spark, data_dir).stream("trade_feed"),
    )


def stream_arrival_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one-minute metrics from raw messages into a copy of the table; late trades count in the open window."""
    dataset = Dataset(spark, data_dir)

    def start_query(
        feed: DataFrame, target_path: str, checkpoint_path: str
    ) -> StreamingQuery:
        return windows.stream_arrival_order_metrics(
            feed, target_path, f"{target_path}_finished", checkpoint_path
        )

    return _run_metrics_job(
        start_query,
        decode_trades(dataset.message_stream()),
        dataset.read("stock_metrics"),
    )


def stream_tumbling_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Run the event-time job with a mid-stream restart and return the closed one-minute windows."""
    recorded_feed = Dataset(spark, data_dir).read("trade_feed")
    return _run_metrics_job_with_restart(
        windows.stream_tumbling_metrics, recorded_feed, stopped_at
    )


def stream_sliding_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Return closed five-minute windows across a restart, after which late trades count only in windows still open."""
    recorded_feed = Dataset(spark, data_dir).read("trade_feed")
    return _run_metrics_job_with_restart(
        windows.stream_sliding_metrics, recorded_feed, stopped_at
    )


def stream_live_metrics(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Run the live job with a mid-stream restart and return all one-minute windows, including open ones."""
    recorded_feed = Dataset(spark, data_dir).read("trade_feed")
    return _run_metrics_job_with_restart(
        windows.stream_live_metrics, recorded_feed, stopped_at
    )


def stream_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion and event-time jobs sequentially and report their throughput and write latency."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    messages = dataset.message_stream()
    feed = dataset.stream("trade_feed")
    with measuring(spark) as meter:
        ingest_query = stream_ingest(
            messages,
            f"{workspace}/trades",
            f"{workspace}/quarantine",
            f"{workspace}/ingest",
        )
        await_all(ingest_query)
        tumbling_query = windows.stream_tumbling_metrics(
            feed, f"{workspace}/stock_metrics", f"{workspace}/tumbling"
        )
        await_all(tumbling_query)
        return meter.report(
            spark, {"ingest": ingest_query, "tumbling_metrics": tumbling_query}
        )
