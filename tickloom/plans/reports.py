"""Dashboard queries and approximate aggregates for system monitoring."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import dashboard
from tickloom.operators import estimates, listings, metrics, summaries
from tickloom.operators.messages import decode_trades
from tickloom.operators.trade_audits import busiest_symbol
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import Dataset
from tickloom.sources.stores import SummaryStore
from tickloom.sources.tables import TradeTable
from tickloom.streaming import dashboard as streaming
from tickloom.streaming.ingest import stream_ingest
from tickloom.streaming.runner import await_all, stopping

# Default ``as_of`` timestamp for lookback windows. Pass ``None`` to use the current time.
REPORT_TIME = datetime(2025, 2, 12, 23, 30, tzinfo=UTC)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard with default settings and return its four panels in one DataFrame."""
    return dashboard.refresh_dashboard(Dataset(spark, data_dir).trades()).as_panels()


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full trade history by symbol, ranked by total value."""
    return summaries.symbol_summary(Dataset(spark, data_dir).trades())


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide metrics over the full trade history."""
    return summaries.overall_metrics(Dataset(spark, data_dir).trades())


def symbol_summary_by_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Compute the symbol summary for each dashboard lookback window."""
    return summaries.symbol_summary_by_lookback(
        Dataset(spark, data_dir).trades(), as_of
    )


def overall_metrics_by_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Compute market-wide metrics for each dashboard lookback window."""
    return summaries.overall_metrics_by_lookback(
        Dataset(spark, data_dir).trades(), as_of
    )


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's share of total traded volume and value."""
    return summaries.volume_share(Dataset(spark, data_dir).trades())


def summary_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the symbol summary and market-wide totals for display."""
    return summaries.summary_display(Dataset(spark, data_dir).trades())


def incremental_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored summary and return its snapshot after each daily load."""
    summary_store = SummaryStore(spark, f"{new_workspace_path(spark)}/summary")
    return dashboard.apply_daily_loads(
        Dataset(spark, data_dir).read("trades"), summary_store
    )


def symbol_series(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return each symbol's chart time series for a 24-hour lookback."""
    series = listings.symbol_series(Dataset(spark, data_dir).trades(), 24, as_of)
    return series.select(
        "symbol",
        "point_no",
        "trade_id",
        "trade_ts",
        "price",
        "volume",
        "is_anomaly",
        "highlighted",
    )


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute OHLCV bars per symbol."""
    return metrics.price_bars(Dataset(spark, data_dir).trades())


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent trades across all symbols."""
    return listings.recent_trades(Dataset(spark, data_dir).trades())


def recent_symbol_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent trades for the symbol with the highest trade count."""
    trades = Dataset(spark, data_dir).trades()
    return listings.recent_symbol_trades(trades, busiest_symbol(trades))


def recent_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent trades per symbol."""
    return listings.recent_trades_per_symbol(Dataset(spark, data_dir).trades())


def recent_trades_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format recent trades for display, using the dashboard's largest row limit."""
    return listings.format_report(
        listings.recent_trades(
            Dataset(spark, data_dir).trades(), max(listings.ROW_LIMITS)
        )
    )


def recent_labelled_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled anomalies among the most recent trades for each row limit."""
    return listings.recent_labelled_trades(Dataset(spark, data_dir).trades())


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price, volume and value per symbol."""
    return estimates.approx_trade_quantiles(Dataset(spark, data_dir).trades())


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly quantiles of ingestion latency, from event time to table write."""
    return estimates.approx_ingest_latency(Dataset(spark, data_dir).read("trades"))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and symbol counts in the feed, per five-minute window and cumulatively."""
    return estimates.approx_distinct_activity(
        Dataset(spark, data_dir).read("trade_feed")
    )


def stream_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live symbol summary from the stored history and the message stream."""
    dataset = Dataset(spark, data_dir)
    checkpoint_path = new_workspace_path(spark)
    await_all(
        streaming.stream_symbol_summary(
            decode_trades(dataset.message_stream()), dataset.trades(), checkpoint_path
        )
    )
    return summaries.with_market_counts(
        streaming.live_summary(spark, checkpoint_path).read()
    )


def stream_recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the final snapshot of recent trades."""
    checkpoint_path = new_workspace_path(spark)
    await_all(
        streaming.stream_recent_trades(
            Dataset(spark, data_dir).stream("trade_feed"), checkpoint_path
        )
    )
    return streaming.open_recent_trades_store(spark, checkpoint_path).latest()


def live_dashboard_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard while ingesting messages into a copy of the history, and return the final panels."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    target_path = f"{workspace}/trades"
    trade_table = TradeTable(spark, target_path)
    panel_store = dashboard.open_saved_panels(spark, f"{workspace}/panels")
    trade_table.load_history(dataset.read("trades"))
    query = stream_ingest(
        dataset.message_stream(),
        target_path,
        f"{workspace}/quarantine",
        f"{workspace}/checkpoint",
    )
    with stopping(query):
        dashboard.run_dashboard_loop(
            trade_table, panel_store, keep_going=lambda: query.isActive
        )
        await_all(query)
    return panel_store.latest()
