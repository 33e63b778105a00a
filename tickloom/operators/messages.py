"""Conversion between topic messages and trades: serialization, validation and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.money import notional_value
from tickloom.operators.decoding import MESSAGE_FIELDS, validate_trades
from tickloom.operators.ordered import first_per_key
from tickloom.schemas import MESSAGE_ID_FIELDS, ARRIVAL_ORDER, TRADE_FIELDS

# Timestamps are serialized in UTC with microsecond precision and no zone suffix. Null fields are included.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_PUBLISHED_TRADE_SCHEMA = (
    "trade_id string, timestamp timestamp, symbol string, price decimal(10,2), volume int, "
    "trade_type string, total_value decimal(20,2), is_anomaly boolean"
)


def json_payload(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS).alias("payload")


def with_total_value(trades: DataFrame) -> DataFrame:
    """Set ``total_value`` to price times volume."""
    return trades.withColumn("total_value", notional_value())


def message_key() -> Column:
    """Return the trade's symbol as the message key, or null if the symbol is empty."""
    return F.nullif(F.col("symbol"), F.lit(""))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Serialize each trade as a JSON message keyed by symbol, recomputing ``total_value``."""
    outgoing = with_total_value(trades).withColumnRenamed("trade_ts", "timestamp")
    return outgoing.select(
        message_key().alias("msg_key"), json_payload(*MESSAGE_FIELDS)
    )


def parse_published_trades(
    messages: DataFrame, passthrough_cols: Sequence[str] = ("msg_key", "payload")
) -> DataFrame:
    """Parse messages from :func:`encode_trades` into columns without enforcing the trade table's constraints."""
    trade = F.from_json("payload", _PUBLISHED_TRADE_SCHEMA, JSON_OPTIONS)
    return messages.select(
        *passthrough_cols, F.inline(F.array(trade))
    ).withColumnRenamed("timestamp", "trade_ts")


def accepted(validated: DataFrame) -> DataFrame:
    """Return valid messages as typed trades with their partition, offset and arrival time."""
    return validated.filter(F.col("reject_reason").isNull()).select(
        *MESSAGE_ID_FIELDS, "arrived_at", *TRADE_FIELDS
    )


def refused(validated: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with their ``reject_reason``."""
    return validated.filter(F.col("reject_reason").isNotNull()).drop(*TRADE_FIELDS)


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of raw messages into trades, dropping invalid messages but keeping duplicates."""
    return accepted(validate_trades(messages))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages, which match the original in every column."""
    return messages.distinct()


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate by trade id, keeping the version that arrived first."""
    return first_per_key(trades, ["trade_id"], ARRIVAL_ORDER)


def ingest_counters(validated: DataFrame) -> DataFrame:
    """Return one row counting read, accepted, anomaly-labelled and rejected messages, including duplicates."""
    is_valid = F.col("reject_reason").isNull()
    return validated.agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_valid).alias("accepted"),
        F.count_if(is_valid & F.col("is_anomaly")).alias("labelled_anomalies"),
        F.count("reject_reason").alias("rejected"),
    )
