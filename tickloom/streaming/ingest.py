"""Streaming ingestion of raw trade messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs.ingest import store_validated, validated_messages
from tickloom.operators.decoding import validate_trades
from tickloom.operators.messages import ingest_counters
from tickloom.session import cached
from tickloom.sources.locations import open_trade_table
from tickloom.sources.stores import CommitLog
from tickloom.sources.tables import open_quarantine_table
from tickloom.sources.topics import Topic
from tickloom.sources.versions import RECENT_VERSIONS, VersionedDirectory
from tickloom.streaming.order import OutOfOrderMonitor
from tickloom.streaming.runner import for_each_delivery

log = logging.getLogger(__name__)

_COUNTER_SCHEMA = (
    "rows_read bigint, accepted bigint, labelled_anomalies bigint, rejected bigint"
)


def _make_ingest_handler(
    spark: SparkSession, target: str, quarantine: str, checkpoint: str
) -> Callable[[DataFrame, int], None]:
    trade_table = open_trade_table(spark, target)
    quarantine_table = open_quarantine_table(spark, quarantine)
    order_monitor = OutOfOrderMonitor(spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with validated_messages(batch_df) as validated_df:
            order_monitor.check(validated_df, batch_id)
            store_validated(validated_df, trade_table, quarantine_table)

    return process_batch


def stream_ingest(
    messages: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write trades, deduplicated by id, to the trade table at ``target`` and invalid messages to ``quarantine``.

    Deduplication uses the table rather than Spark's state store, so late trades are not dropped and ids never expire.
    """
    process_batch = _make_ingest_handler(
        messages.sparkSession, target, quarantine, checkpoint
    )
    return for_each_delivery(messages, process_batch, checkpoint, interval)


def resume_ingest(
    spark: SparkSession,
    topic: Topic,
    commits: CommitLog,
    group: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`stream_ingest`, but resume from a consumer ``group``'s offsets and commit after each micro-batch.

    Offsets are committed only after their messages are stored, so a crash causes harmless reprocessing, never data loss.
    """
    ingest_batch = _make_ingest_handler(spark, target, quarantine, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(batch_df, batch_id)
        commits.commit(group, batch_df)

    return for_each_delivery(
        topic.subscribe(spark, checkpoint, commits.positions(group)),
        process_batch,
        checkpoint,
        interval,
    )


def stream_ingest_counters(
    messages: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Log and save the running counts of read, accepted, labelled and rejected messages after every micro-batch."""
    counter_store = VersionedDirectory(
        messages.sparkSession, target, _COUNTER_SCHEMA, RECENT_VERSIONS
    )

    def process_batch(counters: DataFrame, _: int) -> None:
        with cached(counters):
            log.info("Ingest counters: %s", counters.first().asDict())
            counter_store.write(counters)

    return for_each_delivery(
        ingest_counters(validate_trades(messages)),
        process_batch,
        checkpoint,
        interval,
        "complete",
    )


def read_ingest_counters(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest saved counters, or zeros before the first micro-batch."""
    latest_df = VersionedDirectory(spark, location, _COUNTER_SCHEMA).latest()
    return latest_df.agg(
        *[F.zeroifnull(F.max(name)).alias(name) for name in latest_df.columns]
    )
