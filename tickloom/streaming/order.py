"""Preserve arrival order when a topic's partitions are consumed at different rates.

Jobs that depend on "first arrival" or on a symbol's previous trades only sort rows within a micro-batch. If a lagging
partition delivers older rows in a later micro-batch, they are treated as later arrivals. :class:`ArrivalSorter`
prevents this at the cost of added latency, and :class:`OutOfOrderMonitor` reports when it happens.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import add_seconds
from tickloom.session import cached
from tickloom.sources import files
from tickloom.sources.topics import ParquetTopic
from tickloom.sources.versions import RECENT_VERSIONS, VersionedDirectory
from tickloom.streaming.runner import for_each_delivery

log = logging.getLogger(__name__)

MAX_LAG_SECONDS = 60


class OutOfOrderMonitor:
    """Counts rows whose ``arrived_at`` is earlier than the maximum seen in the job's previous micro-batches."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark, self._checkpoint = spark, checkpoint
        schema = "newest_micros bigint, out_of_order bigint"
        self._marks = VersionedDirectory(
            spark, f"{checkpoint}/order", schema, RECENT_VERSIONS
        )

    def check(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's out-of-order row count and update the running total. ``batch_df`` should be cached."""
        max_micros, prev_count = self._mark(before=batch_id)
        arrival_micros = F.unix_micros("arrived_at")
        prev_max = F.lit(max_micros).cast("bigint")
        max_micros, count = batch_df.agg(
            F.greatest(F.max(arrival_micros), prev_max),
            F.count_if(arrival_micros < prev_max),
        ).first()
        if count:
            log.warning(
                "%d rows of delivery %d reached %s out of arrival order.",
                count,
                batch_id,
                self._checkpoint,
            )
        state_cols = F.lit(max_micros).cast("bigint").alias("newest_micros"), F.lit(
            prev_count + count
        ).alias("out_of_order")
        self._marks.write(self._spark.range(0, 1, 1, 1).select(*state_cols), batch_id)

    def out_of_order(self) -> int:
        """Return the out-of-order row count across all micro-batches so far."""
        return self._mark()[1]

    def _mark(self, before: int | None = None) -> tuple[int | None, int]:
        return (
            self._marks.latest(before).first()
            if self._marks.versions(before)
            else (None, 0)
        )


class ArrivalSorter:
    """Copies a stream to the ``target`` topic in batches ordered by ``arrived_at`` across all partitions.

    Each row is buffered until a row that arrived more than ``max_lag_seconds`` later has been read. This tolerates
    partitions that lag or start late by up to that much. Idle partitions add no delay. The buffer survives restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: ParquetTopic,
        checkpoint: str,
        max_lag_seconds: int = MAX_LAG_SECONDS,
    ):
        self._spark = spark
        self._target = target
        self._checkpoint = checkpoint
        self._max_lag = max_lag_seconds
        self._held = VersionedDirectory(
            spark, f"{checkpoint}/held", target.schema, RECENT_VERSIONS
        )

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_delivery(source, self._pass_on, self._checkpoint, interval)

    def drain(self) -> None:
        """Flush the buffered rows. Call only when the job is stopped and no older rows can arrive."""
        if versions := self._held.versions():
            self._target.record(self._held.latest(), f"drained-{max(versions)}")

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(
            self._spark, f"{self._target.location}/drained-{batch_id - 1}"
        ):
            batch_df = batch_df.unionByName(self._held.latest(before=batch_id))
        with cached(batch_df):
            is_ready = (
                F.col("arrived_at")
                < batch_df.agg(
                    add_seconds(F.max("arrived_at"), -self._max_lag)
                ).scalar()
            )
            self._held.write(batch_df.filter(~is_ready), batch_id)
            self._target.record(batch_df.filter(is_ready), f"sorted-{batch_id}")
