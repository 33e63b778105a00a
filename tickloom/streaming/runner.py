"""Start and stop streaming jobs.

Every job takes a ``checkpoint`` directory, which stores Spark's progress and any job-managed state, and a
trigger ``interval``. With an interval such as ``"2 seconds"`` the job runs until it is stopped. Without one it
processes the available data and terminates. Either way, it resumes from its checkpoint on restart.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources import files

_POLL_SECONDS = 1
# Marks checkpoints whose open windows, window totals and seen ids are compatible with this version.
_STATE_LAYOUT_VERSION = "state-layout-2"


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(**trigger)
        .start()
    )


def for_each_delivery(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The last batch is replayed after a failure."""
    _validate_state_layout(stream.sparkSession, checkpoint)
    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _validate_state_layout(spark: SparkSession, checkpoint: str) -> None:
    """Reject state in an older layout, which would silently shift windows or double-count trades."""

    def exists_in_checkpoint(subpath: str) -> bool:
        return files.exists(spark, f"{checkpoint}/{subpath}")

    if exists_in_checkpoint(_STATE_LAYOUT_VERSION):
        return
    if (
        exists_in_checkpoint("progress/state")
        or exists_in_checkpoint("progress")
        and (exists_in_checkpoint("seen_ids") or exists_in_checkpoint("ledger"))
    ):
        raise ValueError(
            f"{checkpoint} holds the state of an earlier version. Start the job with a new checkpoint."
        )
    files.make_dir(spark, f"{checkpoint}/{_STATE_LAYOUT_VERSION}")


def get_last_committed_batch_id(spark: SparkSession, checkpoint: str) -> int:
    """Return the id of the last committed micro-batch, which will not be replayed, or -1 if there is none."""
    return max(
        map(int, files.glob_paths(spark, f"{checkpoint}/progress/commits", "[0-9]*")),
        default=-1,
    )


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop ``queries`` when the block exits, even if it raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, or the wait is interrupted, stop the rest."""
    with stopping(*queries):
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
