"""Job state stored in tables instead of Spark's state store.

The state store suits windows that are closed by a watermark. The state here either never expires or would send
all of a hot key's rows through one task. State is tagged with the id of the micro-batch that wrote it, and each
batch uses only state from earlier ids, so a replayed batch sees the same state as its first attempt.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.totals import TOTALS_SCHEMA, merge_total_aggs
from tickloom.operators.messages import deduplicate_trades
from tickloom.operators.metrics import totals_to_metrics, aggregate_window_totals
from tickloom.schemas import METRIC_KEY, METRIC_KEY_SCHEMA
from tickloom.session import cached
from tickloom.sources import files
from tickloom.sources.id_index import IdIndex
from tickloom.sources.locations import MetricsSink
from tickloom.sources.tables import DayPartitionedTable
from tickloom.streaming.order import OutOfOrderMonitor
from tickloom.streaming.runner import get_last_committed_batch_id


class SeenIdStore:
    """Stores processed trade ids for deduplication. A replayed batch writes its ids again, which is harmless."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._index = IdIndex(
            spark, f"{checkpoint}/seen_ids", "trade_id string, batch_id bigint"
        )
        self._order = OutOfOrderMonitor(spark, checkpoint)

    def start_from(self, trades: DataFrame) -> None:
        """Initialize the store with the ids of ``trades``, marking them as seen before the first batch."""
        self._index.replace(trades.select("trade_id", F.lit(-1).alias("batch_id")))

    @contextmanager
    def new_trades(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the first arrival of each unseen trade id. The ids are recorded as seen when the block exits."""
        seen_earlier = F.col("batch_id") < batch_id
        with cached(deduplicate_trades(batch_df)) as deduped, cached(
            self._index.without_known(deduped, seen_earlier)
        ) as unseen:
            self._order.check(deduped, batch_id)
            with self._index.adding(
                unseen.select("trade_id", F.lit(batch_id).alias("batch_id"))
            ):
                yield unseen

    def compact(self) -> files.CompactionStats:
        return self._index.compact()


class ClosedWindowStore:
    """Stores market-wide trade and symbol counts per window as batch deltas, so late partitions can update them."""

    def __init__(self, spark: SparkSession, location: str):
        schema = "window_start timestamp, window_end timestamp, total_trades bigint, symbol_count bigint"
        key_cols = ["window_start", "window_end", "batch_id"]
        self._additions = DayPartitionedTable(
            spark, location, f"{schema}, batch_id bigint", "window_start", key_cols
        )

    def add(self, totals: DataFrame) -> None:
        """Append a batch's counts from its per-symbol totals. ``is_first`` flags a symbol that is new to its window."""
        counts = F.sum("trade_count").alias("total_trades"), F.count_if(
            "is_first"
        ).alias("symbol_count")
        self._additions.append_new(
            totals.groupBy("window_start", "window_end", "batch_id").agg(*counts)
        )

    def read(self) -> DataFrame:
        """Return one row per closed window. A window closes once any partition has a trade in a later window."""
        deltas = self._additions.read()
        closed_deltas = deltas.filter(
            F.col("window_start") < deltas.agg(F.max("window_start")).scalar()
        )
        sums = [F.sum(name).alias(name) for name in ("total_trades", "symbol_count")]
        return closed_deltas.groupBy("window_start", "window_end").agg(*sums)


class WindowTotalsStore:
    """Stores each batch's totals per window, so metrics stay exact no matter how late a trade arrives."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        metrics: MetricsSink,
        closed_windows: ClosedWindowStore | None = None,
    ):
        self._entries = _open_window_totals_table(spark, checkpoint)
        self._metrics = metrics
        self._report = closed_windows

    def add(self, windowed_trades: DataFrame, batch_id: int) -> None:
        """Add windowed trades to the stored totals and upsert the metrics of the affected windows."""
        with cached(
            aggregate_window_totals(windowed_trades).withColumn(
                "batch_id", F.lit(batch_id)
            )
        ) as totals:
            extent = self._entries.extent_of(totals)
            if not extent.rows:
                return
            with cached(
                _merge_stored_totals(
                    totals, self._entries.read_matching(totals, extent), batch_id
                )
            ) as merged:
                self._metrics.upsert_metrics(totals_to_metrics(merged), extent)
                if self._report:
                    self._report.add(merged.select("own.*", "is_first"))
                # Append last: writing to the totals table invalidates the cached DataFrames that read from it.
                self._entries.append_batch(
                    merged.filter(~F.col("is_entered")).select("own.*"), extent.rows
                )


def compact_state(spark: SparkSession, checkpoint: str) -> list[files.CompactionStats]:
    """Compact a stopped job's seen ids and merge its stored totals into one row per window and symbol.

    Rows from an uncommitted batch are kept separate because that batch will be replayed.
    """
    compacted_batch_id = F.greatest(
        "batch_id", F.lit(get_last_committed_batch_id(spark, checkpoint))
    ).alias("batch_id")
    totals_table = _open_window_totals_table(spark, checkpoint)
    totals_stats = totals_table.compact(
        lambda df: df.groupBy(*METRIC_KEY, compacted_batch_id).agg(*merge_total_aggs())
    )
    return [totals_stats, SeenIdStore(spark, checkpoint).compact()]


def _open_window_totals_table(
    spark: SparkSession, checkpoint: str
) -> DayPartitionedTable:
    schema = f"{METRIC_KEY_SCHEMA}, {TOTALS_SCHEMA}, batch_id bigint"
    return DayPartitionedTable(
        spark, f"{checkpoint}/ledger", schema, "window_start", METRIC_KEY
    )


def _merge_stored_totals(
    batch_totals: DataFrame, stored_totals: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's totals with those of earlier batches into running totals per window and symbol.

    ``own`` holds the current batch's totals, and ``is_entered`` is true if a failed attempt already stored them.
    """
    is_earlier = F.col("batch_id") < batch_id
    measures = {
        name: F.when(is_earlier, F.col(name))
        for name in stored_totals.columns
        if name not in METRIC_KEY
    }
    prior_totals = stored_totals.withColumns({**measures, "is_earlier": is_earlier})
    combined = batch_totals.withColumn("own", F.struct("*")).unionByName(
        prior_totals, allowMissingColumns=True
    )
    return combined.groupBy(*METRIC_KEY).agg(
        *merge_total_aggs(),
        F.any_value("own", True).alias("own"),
        (F.count_if("is_earlier") == 0).alias("is_first"),
        (F.count_if(~F.col("is_earlier")) > 0).alias("is_entered"),
    )
