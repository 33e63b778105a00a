"""Dashboard reports updated incrementally from the stream. Cost scales with new trades rather than the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.filters import filter_complete
from tickloom.operators.listings import RECENT_LIMIT, recent_trades
from tickloom.operators.summaries import symbol_totals
from tickloom.schemas import TRADE_FIELDS, TRADE_SCHEMA
from tickloom.sources.stores import SummaryStore
from tickloom.sources.versions import RECENT_VERSIONS, VersionedDirectory
from tickloom.streaming.runner import for_each_delivery
from tickloom.streaming.state import SeenIdStore


def _filter_storable_trades(feed: DataFrame) -> DataFrame:
    """Return the rows that have all fields required by the trade table."""
    return filter_complete(feed, "trade_id", "trade_type")


def live_summary(spark: SparkSession, checkpoint: str) -> SummaryStore:
    """Open the summary maintained by :func:`stream_symbol_summary`. It is only valid with that job's checkpoint."""
    return SummaryStore(spark, f"{checkpoint}/summary", RECENT_VERSIONS)


def stream_symbol_summary(
    feed: DataFrame, history: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Bootstrap the summary from ``history``, then add streamed trades, deduplicated by id.

    The history is read as of the first run. Its ids are snapshotted then, so it can safely keep growing.
    """
    spark = feed.sparkSession
    summary_store = live_summary(spark, checkpoint)
    seen_ids = SeenIdStore(spark, checkpoint)
    if not summary_store.loads():
        seen_ids.start_from(history)
        summary_store.apply_load(symbol_totals(history), 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids.new_trades(batch_df, batch_id) as trades:
            summary_store.apply_load(symbol_totals(trades), batch_id + 1)

    return for_each_delivery(
        _filter_storable_trades(feed), process_batch, checkpoint, interval
    )


def open_recent_trades_store(
    spark: SparkSession, checkpoint: str
) -> VersionedDirectory:
    """Open the store maintained by :func:`stream_recent_trades`, with one version per micro-batch."""
    return VersionedDirectory(
        spark, f"{checkpoint}/recent", f"row_no int, {TRADE_SCHEMA}", RECENT_VERSIONS
    )


def stream_recent_trades(
    feed: DataFrame,
    checkpoint: str,
    limit: int = RECENT_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest ``limit`` trades by trade time. Like the trade table, keep only each id's first arrival."""
    spark = feed.sparkSession
    recent_store = open_recent_trades_store(spark, checkpoint)
    seen_ids = SeenIdStore(spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids.new_trades(batch_df, batch_id) as trades:
            candidates = trades.select(*TRADE_FIELDS).union(
                recent_store.latest(before=batch_id).drop("row_no")
            )
            recent_store.write(recent_trades(candidates, limit), batch_id)

    return for_each_delivery(
        _filter_storable_trades(feed), process_batch, checkpoint, interval
    )
