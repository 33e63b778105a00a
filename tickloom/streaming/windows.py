"""Windowed aggregation jobs, which differ in how they handle a late trade.

- The event-time jobs drop it once its window has closed, which keeps their state small.
- The arrival-order job counts it in the window that is open when it arrives.
- The exact jobs count it in its event-time window, however late it is.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import DAY, add_seconds
from tickloom.functions.totals import trade_total_aggs
from tickloom.operators import metrics
from tickloom.operators.filters import filter_complete
from tickloom.operators.lateness import ALLOWED_LATENESS_SECONDS
from tickloom.operators.metrics import SLIDING_WINDOW_SECONDS, WINDOW_SECONDS
from tickloom.schemas import MESSAGE_ID_FIELDS, ARRIVAL_ORDER, METRIC_INPUT_FIELDS
from tickloom.session import cached
from tickloom.sources.locations import open_metrics_table
from tickloom.sources.versions import RECENT_VERSIONS, VersionedDirectory
from tickloom.streaming.runner import for_each_delivery
from tickloom.streaming.state import ClosedWindowStore, SeenIdStore, WindowTotalsStore

# Spark's watermark starts at the Unix epoch and drops older rows, so shift event times forward by at least this much.
_CLOCK_SHIFT_SECONDS = 2_000 * 365 * DAY


def aggregate_event_time_windows(
    feed: DataFrame, seconds: int, slide_seconds: int, allowance_seconds: int, *key: str
) -> DataFrame:
    """Aggregate totals per window, symbol and ``key``. Only complete trades are counted and advance the watermark."""
    shift_seconds = math.ceil(_CLOCK_SHIFT_SECONDS / slide_seconds) * slide_seconds
    trades = filter_complete(feed).withColumn(
        "shifted_ts", add_seconds("trade_ts", shift_seconds)
    )
    window = F.window("shifted_ts", f"{seconds} seconds", f"{slide_seconds} seconds")
    grouped = trades.withWatermark(
        "shifted_ts", f"{allowance_seconds} seconds"
    ).groupBy(window, "symbol", *key)
    bounds = {
        f"window_{bound}": add_seconds(f"window.{bound}", -shift_seconds)
        for bound in ("start", "end")
    }
    return grouped.agg(*trade_total_aggs()).withColumns(bounds).drop("window")


def _upsert_windows(
    totals: DataFrame, mode: str, target: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    table = open_metrics_table(totals.sparkSession, target)
    metrics_df = metrics.totals_to_metrics(totals)
    return for_each_delivery(
        metrics_df,
        lambda batch_df, _: table.upsert_metrics(batch_df),
        checkpoint,
        interval,
        mode,
    )


def stream_tumbling_metrics(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each tumbling window once, after a trade ``allowance_seconds`` past its end advances the watermark."""
    totals = aggregate_event_time_windows(feed, seconds, seconds, allowance_seconds)
    return _upsert_windows(totals, "append", target, checkpoint, interval)


def stream_sliding_metrics(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    seconds: int = SLIDING_WINDOW_SECONDS,
    slide_seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`stream_tumbling_metrics`, but for sliding windows."""
    totals = aggregate_event_time_windows(
        feed, seconds, slide_seconds, allowance_seconds
    )
    return _upsert_windows(totals, "append", target, checkpoint, interval)


def stream_live_metrics(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch, so the table includes open windows whenever the job stops."""
    totals = aggregate_event_time_windows(feed, seconds, seconds, allowance_seconds)
    return _upsert_windows(totals, "update", target, checkpoint, interval)


def stream_exact_metrics(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain metrics that match a batch computation over all input read so far. Windows never close."""
    spark = feed.sparkSession
    totals_store = WindowTotalsStore(
        spark, checkpoint, open_metrics_table(spark, target)
    )
    return for_each_delivery(
        metrics.assign_window(filter_complete(feed), seconds),
        totals_store.add,
        checkpoint,
        interval,
    )


def stream_unique_trade_metrics(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`stream_exact_metrics`, but deduplicate retries by trade id, keeping the first arrival."""
    spark = feed.sparkSession
    seen_ids = SeenIdStore(spark, checkpoint)
    totals_store = WindowTotalsStore(
        spark, checkpoint, open_metrics_table(spark, target)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids.new_trades(batch_df, batch_id) as new_trades:
            totals_store.add(metrics.assign_window(new_trades, seconds), batch_id)

    complete_trades = filter_complete(feed, "trade_id").select(
        *ARRIVAL_ORDER, "trade_id", *METRIC_INPUT_FIELDS
    )
    return for_each_delivery(complete_trades, process_batch, checkpoint, interval)


def stream_arrival_order_metrics(
    feed: DataFrame,
    target: str,
    report_dir: str,
    checkpoint: str,
    seconds: int = WINDOW_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Assign each trade to its topic partition's open window and upsert all changed windows, including open ones.

    Use :class:`ClosedWindowStore` to read the trade and symbol counts per closed window from ``report_dir``.
    """
    spark = feed.sparkSession
    totals_store = WindowTotalsStore(
        spark,
        checkpoint,
        open_metrics_table(spark, target),
        ClosedWindowStore(spark, report_dir),
    )
    max_event_times = VersionedDirectory(
        spark,
        f"{checkpoint}/clocks",
        "partition_id bigint, trade_ts timestamp",
        RECENT_VERSIONS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A partition's saved max event time has a null offset, so it sorts first and seeds the running maximum.
        combined = batch_df.unionByName(
            max_event_times.latest(before=batch_id), allowMissingColumns=True
        )
        with cached(combined.withColumn("task", F.spark_partition_id())) as combined:
            windowed = metrics.assign_open_window(
                combined, seconds, tie_breaks=["task"]
            )
            totals_store.add(windowed.filter(F.col("msg_offset").isNotNull()), batch_id)
            max_event_times.write(
                combined.groupBy("partition_id").agg(
                    F.max("trade_ts").alias("trade_ts")
                ),
                batch_id,
            )

    return for_each_delivery(
        filter_complete(feed).select(*MESSAGE_ID_FIELDS, *METRIC_INPUT_FIELDS),
        process_batch,
        checkpoint,
        interval,
    )
