"""Replay a recorded topic to test how a job handles restarts or subscribing to an already active topic."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import as_utc
from tickloom.sources.topics import LATEST_OFFSETS, ParquetTopic
from tickloom.streaming.runner import await_all, stopping

StartJob = Callable[[DataFrame], StreamingQuery]


def split_by_arrival(
    recording: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by ``arrived_at``: before the first cutoff, between consecutive cutoffs, and from the last onward."""
    cutoff_filters = [
        F.lit(False),
        *[F.col("arrived_at") < F.lit(as_utc(cutoff)) for cutoff in cutoffs],
        F.lit(True),
    ]
    return [
        recording.filter(~before_start & before_end)
        for before_start, before_end in pairwise(cutoff_filters)
    ]


def replay_with_restarts(
    recording: DataFrame,
    restart_times: Sequence[datetime],
    workspace: str,
    start_job: StartJob,
) -> None:
    """Run a job over the recording, restarting it from its checkpoint at each of the ``restart_times``."""
    topic = ParquetTopic(f"{workspace}/topic", recording.schema.toDDL())
    for batch_df in split_by_arrival(recording, restart_times):
        topic.record(batch_df)
        await_all(start_job(topic.subscribe(recording.sparkSession, workspace)))


def replay_with_late_subscriber(
    recording: DataFrame, subscribed_at: datetime, workspace: str, start_job: StartJob
) -> None:
    """Start a long-running job from the latest offsets as of ``subscribed_at``, then publish the remaining rows."""
    topic = ParquetTopic(f"{workspace}/topic", recording.schema.toDDL())
    backlog, remaining = split_by_arrival(recording, [subscribed_at])
    topic.record(backlog)
    query = start_job(
        topic.subscribe(recording.sparkSession, workspace, LATEST_OFFSETS)
    )
    with stopping(query):
        topic.record(remaining)
        query.processAllAvailable()
