"""Trade topic audits: consumer lag, ingest progress, duplicate ids and reconciliation with the trade table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, floor_time
from tickloom.operators.joins import lookup_join, shuffled
from tickloom.operators.messages import deduplicate_trades
from tickloom.operators.ordered import (
    running_count,
    running_max,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from tickloom.schemas import (
    MESSAGE_ID_FIELDS,
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    TRADE_FIELDS,
)
from tickloom.session import materialize

PROGRESS_INTERVAL = 100

_TRADE_VALUE_FIELDS = [name for name in TRADE_FIELDS if name != "trade_id"]


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition. After a rewind, it may not be the max."""
    latest = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", "partition_id").agg(
        latest["next_offset"].alias("next_offset")
    )


def consumer_group_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count pending messages per consumer group and partition. Lag is 0 where the group has never committed."""
    offsets = materialize(latest_committed_offsets(commits))
    # The collected list grows with the topic's partition count, not its message count.
    partitions = (
        messages.select("partition_id").union(offsets.select("partition_id")).distinct()
    )
    all_partitions = partitions.agg(F.collect_list("partition_id")).scalar()
    return (
        offsets.select("group_name")
        .distinct()
        .withColumn("partition_id", all_partitions)
        .withColumn("partition_id", F.explode("partition_id"))
        .join(offsets, ["group_name", "partition_id"], "left")
        .join(
            _count_pending_messages(offsets, messages),
            ["partition_id", "next_offset"],
            "left",
        )
        .select(
            "group_name",
            "partition_id",
            "next_offset",
            "pending_messages",
            "oldest_pending",
        )
        .fillna(0, ["pending_messages"])
    )


def _count_pending_messages(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Count pending messages per partition and committed offset.

    Offsets have gaps, so messages must be counted. Each is counted once, under the nearest committed offset
    at or before it, regardless of the number of groups. A reverse cumulative sum of these counts gives the lag.
    """
    start_offsets = offsets.groupBy("partition_id").agg(
        F.collect_set("next_offset").alias("starts")
    )
    range_start = F.array_max(
        F.filter("starts", lambda start: start <= F.col("msg_offset"))
    )
    range_counts = (
        lookup_join(
            messages.select(*ARRIVAL_ORDER),
            start_offsets,
            "partition_id",
            as_large_as=offsets,
        )
        .filter(F.col("msg_offset") >= F.array_min("starts"))
        .groupBy("partition_id", range_start.alias("next_offset"))
        .agg(
            F.count_distinct("msg_offset").alias("messages"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    join_keys = ["partition_id", "next_offset"]
    pending_window = Window.partitionBy("partition_id").orderBy(F.desc("next_offset"))
    return (
        offsets.select(*join_keys)
        .distinct()
        .join(range_counts, join_keys, "left")
        .select(
            *join_keys,
            F.sum("messages").over(pending_window).alias("pending_messages"),
            F.min("oldest").over(pending_window).alias("oldest_pending"),
        )
    )


def ingest_progress_marks(
    accepted: DataFrame, interval: int = PROGRESS_INTERVAL
) -> DataFrame:
    """Return the running count of labelled anomalies after every ``interval`` accepted trades and after the last."""
    labelled = F.when(F.col("is_anomaly"), 1).otherwise(0).alias("labelled")
    # Duplicate messages tie in arrival order. A unique id, made stable by the checkpoint, lets them span slices.
    tie_break = F.monotonically_increasing_id().alias("tie_break")
    trades = materialize(
        accepted.select(*ARRIVAL_ORDER, tie_break, "trade_id", labelled)
    )
    counts = {
        "accepted": running_count(),
        "labelled_anomalies": running_sum(F.col("labelled")),
    }
    numbered = with_running_aggregates(trades, [*ARRIVAL_ORDER, "tie_break"], **counts)
    should_report = (F.col("accepted") % interval == 0) | (
        F.col("accepted") == trades.agg(F.count("*")).scalar()
    )
    return numbered.filter(should_report).select(
        "accepted", "labelled_anomalies", "trade_id", "arrived_at"
    )


def repeated_trade_ids(published: DataFrame) -> DataFrame:
    """Find trade ids in multiple distinct messages. One version indicates harmless retries; more, a conflict."""
    return (
        published.groupBy("trade_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct(F.struct(*_TRADE_VALUE_FIELDS)).alias("version_count"),
            F.count_distinct("partition_id").alias("partition_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .filter(F.col("message_count") > 1)
    )


def topic_store_reconciliation(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each trade's first published version with the table, reporting ``missing``, ``same`` or ``differs``."""
    stored_versions = stored.select(
        "trade_id", F.struct(*_TRADE_VALUE_FIELDS).alias("stored")
    )
    joined = deduplicate_trades(published).join(
        shuffled(stored_versions), "trade_id", "left"
    )
    diff_cols = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
            for name in _TRADE_VALUE_FIELDS
        ],
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(diff_cols == "", "same")
        .otherwise("differs")
    )
    return joined.select(
        "trade_id",
        *MESSAGE_ID_FIELDS,
        status.alias("status"),
        F.when(status == "differs", diff_cols).alias("differing_columns"),
    )


def with_message_order(published: DataFrame) -> DataFrame:
    """Add a per-symbol ``message_no`` and the partition's ``open_window_start`` to each published trade.

    ``is_in_order`` is true if no later trade precedes it in its partition. ``published`` is read more than once.
    """
    numbered = materialize(
        with_row_number(published, "message_no", ["msg_offset"], ["symbol"])
    )
    sort_key = F.struct(*EVENT_TIME_ORDER)
    return with_running_aggregates(
        numbered, ["msg_offset"], ["partition_id"], latest=running_max(sort_key)
    ).select(
        *numbered.columns,
        floor_time("latest.trade_ts", MINUTE).alias("open_window_start"),
        (F.col("latest") == sort_key).alias("is_in_order"),
    )
