"""Measure job throughput and write latency from Spark's progress reports and compare them with the targets."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

TARGET_TRADES_PER_SECOND = 1000.0
TARGET_WRITE_DELAY_SECONDS = 1.0

_REPORT_WAIT_SECONDS = 60


@dataclass
class _RunStats:
    batches: int = 0
    rows: int = 0
    seconds: float = 0.0
    last_seconds: float = 0.0
    worst_delay: float | None = None
    has_ended: bool = False


class ThroughputMeter(StreamingQueryListener):
    """Accumulates stats over all micro-batches of each job, however long it runs. Create with :func:`measuring`."""

    def __init__(self):
        self._runs: dict[str, _RunStats] = defaultdict(_RunStats)
        self._changed = Condition()

    def report(
        self, spark: SparkSession, jobs: Mapping[str, StreamingQuery]
    ) -> DataFrame:
        """Return one row per job, aggregated over all its micro-batches so far.

        ``write_delay_seconds`` is the maximum latency from reading a trade that closes a window to writing that window.
        It spans two batches, because the watermark advances between batches, and is null if no window has closed.
        """
        stopped_jobs = [job for job, query in jobs.items() if not query.isActive]
        with self._changed:
            runs = {job: self._runs[query.runId] for job, query in jobs.items()}
            if not self._changed.wait_for(
                lambda: all(runs[job].has_ended for job in stopped_jobs),
                _REPORT_WAIT_SECONDS,
            ):
                raise TimeoutError(
                    "Not all progress reports have arrived. Was the job started while measuring?"
                )
            rows = [
                (job, run.batches, run.rows, run.seconds, run.worst_delay)
                for job, run in runs.items()
            ]
        schema = "job string, batches bigint, input_rows bigint, busy_seconds double, delay double"
        rate = F.try_divide("input_rows", "busy_seconds")
        delay = F.col("delay")
        return spark.createDataFrame(rows, schema).select(
            *["job", "batches", "input_rows", "busy_seconds"],
            rate.alias("trades_per_second"),
            F.lit(TARGET_TRADES_PER_SECOND).alias("target_trades_per_second"),
            (rate >= TARGET_TRADES_PER_SECOND).alias("meets_rate"),
            delay.alias("write_delay_seconds"),
            F.lit(TARGET_WRITE_DELAY_SECONDS).alias("target_write_delay_seconds"),
            (delay < TARGET_WRITE_DELAY_SECONDS).alias("meets_delay"),
        )

    def onQueryStarted(self, event) -> None:
        """No-op: a run is registered on its first progress report."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if "addBatch" not in progress.durationMs:
            return
        with self._changed:
            run = self._runs[str(progress.runId)]
            batch_seconds = progress.durationMs["triggerExecution"] / 1000
            if any(operator.numRowsRemoved for operator in progress.stateOperators):
                run.worst_delay = max(
                    run.worst_delay or 0.0, run.last_seconds + batch_seconds
                )
            run.batches += 1
            run.rows += progress.numInputRows
            run.seconds += batch_seconds
            run.last_seconds = batch_seconds

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._runs[str(event.runId)].has_ended = True
            self._changed.notify_all()


@contextmanager
def measuring(spark: SparkSession) -> Iterator[ThroughputMeter]:
    """Measure the streaming jobs that are started within the block."""
    meter = ThroughputMeter()
    spark.streams.addListener(meter)
    try:
        yield meter
    finally:
        spark.streams.removeListener(meter)
