"""Queries for publishing, decoding and storing trades, and for auditing the topic and trade table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import ingest, store
from tickloom.operators import messages, topic_audits, trade_audits
from tickloom.operators.decoding import validate_trades
from tickloom.schemas import MESSAGE_ID_FIELDS, TRADE_FIELDS
from tickloom.session import new_workspace_path
from tickloom.sources.datasets import Dataset
from tickloom.sources.stores import CommitLog
from tickloom.sources.tables import TradeTable, open_quarantine_table
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming import ingest as streaming
from tickloom.streaming.fan_out import FanOut
from tickloom.streaming.replay import replay_with_late_subscriber, split_by_arrival
from tickloom.streaming.runner import await_all

INGEST_GROUP = "store"
SUBSCRIBED_AT = datetime(2025, 2, 13, tzinfo=UTC)
DELIVERY_STARTS = tuple(
    SUBSCRIBED_AT + timedelta(minutes=minutes) for minutes in (-15, 0, 15)
)
REPLAY_PARTITIONS = 12


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored trades as JSON messages and read them back."""
    topic_path = f"{new_workspace_path(spark)}/topic"
    ingest.publish_trades(Dataset(spark, data_dir).trades(), topic_path)
    return messages.parse_published_trades(ParquetTopic(topic_path).read(spark))


def replay_trade_history(
    spark: SparkSession, data_dir: str, partitions: int = REPLAY_PARTITIONS
) -> DataFrame:
    """Replay stored trades to a topic in event-time order and read them back with their partitions and offsets."""
    return ingest.replay_history(
        Dataset(spark, data_dir).trades(),
        f"{new_workspace_path(spark)}/topic",
        partitions,
    )


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate valid messages, returning typed trades with their partitions and offsets."""
    return messages.deduplicate_messages(
        messages.decode_trades(Dataset(spark, data_dir).read("trade_messages"))
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all messages and return the quarantined records."""
    quarantine = open_quarantine_table(spark, f"{new_workspace_path(spark)}/quarantine")
    ingest.quarantine_rejected(
        validate_trades(Dataset(spark, data_dir).read("trade_messages")), quarantine
    )
    return quarantine.read().select(*MESSAGE_ID_FIELDS, "payload", "reject_reason")


def history_with_backlog(dataset: Dataset) -> DataFrame:
    """Ingest all messages into a copy of the trade table and return it with inserted trades flagged ``is_new``."""
    workspace = new_workspace_path(dataset.spark)
    trades = TradeTable(dataset.spark, f"{workspace}/trades")
    trades.load_history(dataset.read("trades"))
    ingest.ingest_messages(
        dataset.read("trade_messages"),
        trades,
        open_quarantine_table(dataset.spark, f"{workspace}/quarantine"),
    )
    return trades.read().select(
        *TRADE_FIELDS, F.col("msg_offset").isNotNull().alias("is_new")
    )


def append_new_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade history merged with the message backlog. Existing trades are never overwritten."""
    return history_with_backlog(Dataset(spark, data_dir))


def create_trade_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store and summarize it per table and day. Setup runs twice to demonstrate idempotency."""
    dataset = Dataset(spark, data_dir)
    store_args = (
        spark,
        new_workspace_path(spark),
        dataset.read("trades"),
        dataset.read("stock_metrics"),
    )
    store.create_trade_store(*store_args)
    return store.create_trade_store(*store_args).contents()


def enforce_trade_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unvalidated feed into a copy of the trade table and report each row as inserted, ignored or refused."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    trades = TradeTable(spark, f"{workspace}/trades")
    rejected = ingest.open_rejected_trades_table(spark, f"{workspace}/refused")
    trades.load_history(dataset.read("trades"))
    return ingest.load_typed_trades(dataset.read("trade_feed"), trades, rejected)


def compact_trade_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a copy of the store after ingesting four message batches, compacting after the third and fourth."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    tables = store.create_trade_store(
        spark, workspace, dataset.read("trades"), dataset.read("stock_metrics")
    )
    topic = ParquetTopic(f"{workspace}/topic")
    for batch_number, batch in enumerate(
        split_by_arrival(dataset.read("trade_messages"), DELIVERY_STARTS), 1
    ):
        topic.record(batch)
        FanOut(workspace).run(topic.subscribe(spark, workspace), ["ingest", "metrics"])
        if batch_number >= 3:
            store.compact_store(spark, workspace)
    return tables.symbol_contents()


def trade_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol and overall, and log whether the data check passed."""
    return store.check_trade_data(
        spark, Dataset(spark, data_dir).location("trades")
    ).counts


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct traded symbols in sorted order."""
    return trade_audits.distinct_symbols(Dataset(spark, data_dir).trades()).orderBy(
        "symbol"
    )


def total_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades whose ``total_value`` does not equal price times volume."""
    return trade_audits.total_value_audit(Dataset(spark, data_dir).trades())


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    dataset = Dataset(spark, data_dir)
    return topic_audits.consumer_group_lag(
        dataset.read("consumer_commits"), dataset.read("trade_messages")
    )


def ingest_progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ingest job's progress log from the topic."""
    return topic_audits.ingest_progress_marks(
        messages.decode_trades(Dataset(spark, data_dir).read("trade_messages"))
    )


def repeated_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade IDs that are duplicated across messages."""
    return topic_audits.repeated_trade_ids(decode_trade_messages(spark, data_dir))


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published trades against the trade table."""
    dataset = Dataset(spark, data_dir)
    return topic_audits.topic_store_reconciliation(
        messages.decode_trades(dataset.read("trade_messages")), dataset.trades()
    )


def stream_ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into a new trade table and return its rows."""
    workspace = new_workspace_path(spark)
    source = Dataset(spark, data_dir).message_stream()
    target = f"{workspace}/trades"
    await_all(
        streaming.stream_ingest(
            source, target, f"{workspace}/quarantine", f"{workspace}/checkpoint"
        )
    )
    return TradeTable(spark, target).read().select(*TRADE_FIELDS)


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the message stream and return the final ingest counters."""
    workspace = new_workspace_path(spark)
    source = Dataset(spark, data_dir).message_stream()
    target = f"{workspace}/counters"
    await_all(
        streaming.stream_ingest_counters(source, target, f"{workspace}/checkpoint")
    )
    return streaming.read_ingest_counters(spark, target)


def ingest_resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = INGEST_GROUP
) -> DataFrame:
    """Resume from a consumer group's committed offsets and return the trades added to a copy of the history."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark)
    target, quarantine, checkpoint = (
        f"{workspace}/{name}" for name in ("trades", "quarantine", "checkpoint")
    )
    trades = TradeTable(spark, target)
    commit_log = CommitLog(spark, f"{workspace}/commits")
    trades.load_history(dataset.read("trades"))
    commit_log.load_history(dataset.read("consumer_commits"))
    topic = ParquetTopic(dataset.location("trade_messages"))
    await_all(
        streaming.resume_ingest(
            spark, topic, commit_log, group, target, quarantine, checkpoint
        )
    )
    return (
        trades.read()
        .filter(F.col("msg_offset").isNotNull())
        .select(*TRADE_FIELDS, *MESSAGE_ID_FIELDS)
    )


def live_topic_tail(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Return the trades ingested by a consumer that subscribes at the latest offsets and skips the backlog."""
    workspace = new_workspace_path(spark)
    target, quarantine, checkpoint = (
        f"{workspace}/{name}" for name in ("trades", "quarantine", "checkpoint")
    )
    replay_with_late_subscriber(
        Dataset(spark, data_dir).read("trade_messages"),
        subscribed_at,
        workspace,
        lambda source: streaming.stream_ingest(
            source, target, quarantine, checkpoint, interval="200 milliseconds"
        ),
    )
    return TradeTable(spark, target).read().select(*TRADE_FIELDS, *MESSAGE_ID_FIELDS)


def stream_topic_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one topic to the ingest, minute metrics and volume alert jobs and summarize their output per symbol."""
    fan_out = FanOut(new_workspace_path(spark))
    fan_out.run(Dataset(spark, data_dir).message_stream())
    return fan_out.summary(spark)
