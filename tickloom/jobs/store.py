"""Jobs that create, check, backfill and compact the trade and metrics tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.joins import shuffled
from tickloom.operators.metrics import WINDOW_SECONDS, tumbling_metrics
from tickloom.operators.ordered import first_per_key
from tickloom.operators.trade_audits import trade_counts
from tickloom.schemas import METRIC_FIELDS, METRIC_KEY
from tickloom.session import materialize
from tickloom.sources import files
from tickloom.sources.locations import read_trades
from tickloom.sources.tables import MetricsTable, TradeTable, open_quarantine_table
from tickloom.streaming.state import compact_state

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TradeStore:
    trades: TradeTable
    metrics: MetricsTable

    def contents(self) -> DataFrame:
        """Return row counts, sums and time ranges per table and day, to verify that a load is complete."""
        trades = self.trades.read().withColumnsRenamed(
            {"trade_ts": "time", "volume": "total_volume"}
        )
        metrics = self.metrics.read().withColumnRenamed("window_start", "time")
        return _summarize_by_day(trades, "trades").union(
            _summarize_by_day(metrics, "stock_metrics")
        )

    def symbol_contents(self) -> DataFrame:
        """Return row counts and sums per table, day and symbol."""
        trades = self.trades.read().selectExpr(
            "'trades'", "trade_ts", "symbol", "1", "volume", "total_value", "price"
        )
        measures = ["trade_count", "total_volume", "total_value", "avg_price"]
        metrics = self.metrics.read().selectExpr(
            "'stock_metrics' AS table_name", "window_start", "symbol", *measures
        )
        grouped = metrics.union(trades).groupBy(
            "table_name", utc_date("window_start").alias("data_day"), "symbol"
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("total_value").cast("decimal(30,2)").alias("total_value"),
            F.sum("avg_price").cast("decimal(30,2)").alias("price_sum"),
        )


def open_store(spark: SparkSession, location: str) -> TradeStore:
    return TradeStore(
        TradeTable(spark, f"{location}/trades"),
        MetricsTable(spark, f"{location}/stock_metrics"),
    )


def create_trade_store(
    spark: SparkSession,
    location: str,
    trades: DataFrame | None = None,
    metrics: DataFrame | None = None,
) -> TradeStore:
    """Create the ``trades`` and ``stock_metrics`` tables under ``location`` and load existing data into them.

    Only missing keys are inserted, and duplicates resolve to the row with the lowest ``row_id``, so the job is
    idempotent.
    """
    store = open_store(spark, location)
    for table, history in [(store.trades, trades), (store.metrics, metrics)]:
        table.create()
        if history is not None:
            _insert_missing_rows(table, history)
    return store


def _insert_missing_rows(table: TradeTable | MetricsTable, history: DataFrame) -> None:
    """Insert the rows of ``history`` whose keys are missing from ``table``, deduplicating if needed.

    A single pass over the key columns finds whether any keys are missing and whether any of those are duplicated.
    Full rows are shuffled only when necessary, so a history without duplicates keeps its time order.
    """
    stored_keys = table.keys()
    key_cols = stored_keys.columns
    all_keys = history.select(*key_cols, F.lit(True).alias("is_offered")).union(
        stored_keys.withColumn("is_offered", F.lit(False))
    )
    missing_key_counts = all_keys.groupBy(key_cols).agg(
        F.when(F.every("is_offered"), F.count("*")).alias("offers")
    )
    if max_rows_per_key := missing_key_counts.agg(F.max("offers")).first()[0]:
        table.load_history(
            history
            if max_rows_per_key == 1
            else first_per_key(history, key_cols, ["row_id"])
        )


def compact_store(
    spark: SparkSession, location: str, checkpoints: Sequence[str] = ()
) -> list[files.CompactionStats]:
    """Merge small files in a store's tables, drop superseded rows, and compact the saved state of its stopped jobs.

    This covers the checkpoints under ``<location>/checkpoints`` and any additional ``checkpoints``. Table contents
    are verified to be unchanged, and the jobs resume where they stopped. It is safe to interrupt and rerun.
    Logs and returns the file and physical row counts of each dataset before and after compaction.
    """
    store = open_store(spark, location)
    quarantine = open_quarantine_table(spark, f"{location}/quarantine")
    results = [*store.trades.compact(), store.metrics.compact(), quarantine.compact()]
    store_checkpoints = [
        f"{location}/{path}"
        for path in files.glob_paths(spark, location, "checkpoints/*")
    ]
    for checkpoint in [*store_checkpoints, *checkpoints]:
        results += compact_state(spark, checkpoint)
    results = [stats for stats in results if stats.files_before]
    for stats in results:
        log.info(
            "Compacted %s from %d files with %d rows to %d files with %d rows.", *stats
        )
    return results


def _summarize_by_day(df: DataFrame, table_name: str) -> DataFrame:
    return df.groupBy(
        F.lit(table_name).alias("table_name"), utc_date("time").alias("data_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("total_value").cast("decimal(30,2)").alias("total_value"),
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
    )


@dataclass(frozen=True)
class DataCheckResult:
    passed: bool
    counts: DataFrame


def check_trade_data(spark: SparkSession, location: str) -> DataCheckResult:
    """Count the trades at ``location``. The check fails if the table is missing or empty."""
    counts = trade_counts(read_trades(spark, location))
    first_row = counts.select("all_trades").first()
    if first_row:
        log.info("PASS: the trade table holds %d trades.", first_row.all_trades)
    else:
        log.warning("FAIL: the trade table is missing or empty.")
    return DataCheckResult(first_row is not None, counts)


def backfill_window_metrics(
    trades: DataFrame, table: MetricsTable, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Recompute window metrics from ``trades`` and upsert them to fill gaps and replace stale rows.

    Returns the full table with each row's ``outcome``: ``inserted``, ``replaced`` or ``kept``.
    """
    key_cols = list(METRIC_KEY)
    stored_keys = shuffled(
        table.read().select(*key_cols, F.lit("replaced").alias("outcome"))
    )
    recomputed = materialize(
        tumbling_metrics(trades, window_seconds)
        .join(stored_keys, key_cols, "left")
        .fillna("inserted", ["outcome"])
    )
    table.upsert_metrics(recomputed.drop("outcome"))
    result = (
        table.read()
        .join(shuffled(recomputed.select(*key_cols, "outcome")), key_cols, "left")
        .fillna("kept", ["outcome"])
    )
    return result.select(
        *METRIC_FIELDS, "outcome", F.col("row_id").alias("stored_row_id")
    )
