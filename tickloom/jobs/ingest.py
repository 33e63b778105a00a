"""Ingestion jobs: publish trades to a topic, and load messages or unvalidated rows into the trade table."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import as_utc
from tickloom.operators.constraints import first_null_column
from tickloom.operators.decoding import validate_trades
from tickloom.operators.joins import shuffled, with_join_hint
from tickloom.operators.messages import (
    accepted,
    encode_trades,
    parse_published_trades,
    refused,
    deduplicate_messages,
)
from tickloom.operators.topic_audits import with_message_order
from tickloom.schemas import MESSAGE_ID_FIELDS, FEED_SCHEMA
from tickloom.session import cached, materialize
from tickloom.sources.locations import TradeSink, open_topic
from tickloom.sources.tables import DayPartitionedTable, TradeTable

log = logging.getLogger(__name__)


def publish_trades(
    trades: DataFrame, target: str, partitions: int | None = None
) -> None:
    """Publish every trade to the topic at ``target`` as JSON, keyed by symbol and ordered by time, then id."""
    topic = open_topic(target, partitions)
    topic.publish(encode_trades(topic.in_sending_order(trades)))


def replay_history(
    trades: DataFrame, target: str, partitions: int | None = None
) -> DataFrame:
    """Publish ``trades`` to a new topic and return the messages read back from it.

    Raises ``RuntimeError`` unless every partition is in event-time order. That order ensures the arrival-order job
    assigns each trade to the correct one-minute window.
    """
    publish_trades(trades, target, partitions)
    published = parse_published_trades(
        open_topic(target).read(trades.sparkSession), MESSAGE_ID_FIELDS
    )
    ordered = materialize(
        with_message_order(
            materialize(
                published.select(*MESSAGE_ID_FIELDS, "trade_id", "trade_ts", "symbol")
            )
        )
    )
    if out_of_order_count := ordered.filter(~F.col("is_in_order")).count():
        raise RuntimeError(
            f"{out_of_order_count} messages of {target} follow a later trade. Was the topic new?"
        )
    return ordered.drop("is_in_order")


def quarantine_rejected(validated: DataFrame, quarantine: DayPartitionedTable) -> None:
    """Deduplicate rejected messages and append the new ones to ``quarantine`` with their reject reason."""
    quarantine.append_new(deduplicate_messages(refused(validated)))


def validated_messages(messages: DataFrame) -> AbstractContextManager[DataFrame]:
    """Decode and validate ``messages``, cached for a ``with`` block. Only rejected messages keep their payload."""
    rejected_payload = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    return cached(validate_trades(messages).withColumn("payload", rejected_payload))


def store_validated(
    validated: DataFrame, trades: TradeSink, quarantine: DayPartitionedTable
) -> None:
    quarantine_rejected(validated, quarantine)
    trades.append_trades(accepted(validated))


def ingest_messages(
    messages: DataFrame, trades: TradeSink, quarantine: DayPartitionedTable
) -> None:
    """Store the new trades in ``messages`` and quarantine invalid messages. This operation is idempotent."""
    with validated_messages(messages) as validated:
        store_validated(validated, trades, quarantine)


def open_rejected_trades_table(
    spark: SparkSession, location: str
) -> DayPartitionedTable:
    """Open the table of typed rows rejected by the trade table. ``null_column`` names the offending column."""
    return DayPartitionedTable(
        spark,
        location,
        f"{FEED_SCHEMA}, null_column string",
        "arrived_at",
        MESSAGE_ID_FIELDS,
    )


def load_typed_trades(
    feed: DataFrame, trades: TradeTable, rejected_table: DayPartitionedTable
) -> DataFrame:
    """Load unvalidated rows into the trade table and return the outcome for each row.

    ``outcome`` is ``refused`` if a required column is null, ``inserted`` for the first arrival of a new trade id, and
    ``ignored`` otherwise. Each row also includes the timestamp, price and label now stored for its id. Rejected rows
    are written to ``rejected_table`` without failing the load or blocking other rows. The load is idempotent.
    """
    validated = feed.withColumn("null_column", first_null_column())
    is_rejected = F.col("null_column").isNotNull()
    start_time = as_utc(None)
    trades.create()
    rejected_table.append_new(validated.filter(is_rejected))
    trades.append_trades(validated.filter(~is_rejected))
    row_count, rejected_count = validated.agg(
        F.count("*"), F.count("null_column")
    ).first()
    log.info("The trade table refused %d of %d rows.", rejected_count, row_count)

    stored = trades.read().join(
        with_join_hint(feed.select("trade_id").distinct(), row_count),
        "trade_id",
        "left_semi",
    )
    stored = stored.select(
        "trade_id",
        F.when(
            F.col("created_at") >= F.lit(start_time), F.struct(*MESSAGE_ID_FIELDS)
        ).alias("inserted_from"),
        F.col("trade_ts").alias("stored_ts"),
        F.col("price").alias("stored_price"),
        F.col("is_anomaly").alias("stored_label"),
    )
    outcome = F.when(is_rejected, "refused").when(
        F.col("inserted_from") == F.struct(*MESSAGE_ID_FIELDS), "inserted"
    )
    # Both sides get a new shuffle used only by this join, so Spark can split a partition skewed by a hot trade id.
    return validated.join(shuffled(materialize(stored)), "trade_id", "left").select(
        *[
            *MESSAGE_ID_FIELDS,
            "trade_id",
            outcome.otherwise("ignored").alias("outcome"),
        ],
        *["null_column", "stored_ts", "stored_price", "stored_label"],
    )
