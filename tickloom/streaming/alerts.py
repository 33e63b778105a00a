"""Streaming alert jobs: high-volume trades, z-score outliers, and high-volume trades enriched with window metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.money import rounded_mean
from tickloom.operators.alerts import (
    HIGH_VOLUME_THRESHOLD,
    high_volume_alerts,
    is_high_volume,
)
from tickloom.operators.detection import OUTLIER_FIELDS, zscore_outliers
from tickloom.operators.joins import lookup_join
from tickloom.operators.lateness import ALLOWED_LATENESS_SECONDS
from tickloom.operators.messages import JSON_OPTIONS, json_payload
from tickloom.operators.metrics import WINDOW_SECONDS
from tickloom.schemas import MESSAGE_ID_FIELDS
from tickloom.session import cached
from tickloom.sources.locations import open_sink
from tickloom.sources.stores import ModelStore
from tickloom.sources.tables import DayPartitionedTable
from tickloom.streaming.runner import for_each_delivery, start
from tickloom.streaming.windows import aggregate_event_time_windows

VOLUME_ALERT_SCHEMA = (
    "timestamp timestamp, symbol string, price decimal(10,2), volume int, reason string"
)
ZSCORE_ALERT_SCHEMA = (
    "partition_id bigint, msg_offset bigint, trade_id string, timestamp timestamp, symbol string, "
    "price decimal(10,2), volume int, price_z double, volume_z double, types string"
)
ENRICHED_ALERT_SCHEMA = (
    "partition_id bigint, msg_offset bigint, symbol string, trade_ts timestamp, price decimal(10,2), volume int, "
    "window_start timestamp, window_trades bigint, window_volume bigint, window_avg_price decimal(10,2), "
    "volume_share double"
)


def publish_alerts(
    alerts: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each row of a stream as an unkeyed JSON message, with ``trade_ts`` serialized as ``timestamp``."""
    messages = alerts.withColumnRenamed("trade_ts", "timestamp").select(
        json_payload("*")
    )
    return start(open_sink(target).stream_writer(messages), checkpoint, interval)


def read_alerts(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read published alerts and parse their JSON payloads with ``schema``."""
    alerts = (
        open_sink(location)
        .read(spark)
        .select(F.inline(F.array(F.from_json("payload", schema, JSON_OPTIONS))))
    )
    return alerts.withColumnRenamed("timestamp", "trade_ts")


def stream_high_volume_alerts(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    threshold: int = HIGH_VOLUME_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish an alert for every trade of more than ``threshold`` shares, including late and duplicate trades."""
    return publish_alerts(
        high_volume_alerts(feed, threshold), target, checkpoint, interval
    )


def stream_zscore_alerts(
    feed: DataFrame,
    model_location: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish an alert for every z-score outlier, using the baseline loaded at job startup."""
    outliers = zscore_outliers(
        feed, ModelStore(feed.sparkSession, model_location).load()
    )
    return publish_alerts(
        outliers.select(*MESSAGE_ID_FIELDS, *OUTLIER_FIELDS),
        target,
        checkpoint,
        interval,
    )


def open_enriched_alerts_table(
    spark: SparkSession, location: str
) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark, location, ENRICHED_ALERT_SCHEMA, "trade_ts", MESSAGE_ID_FIELDS
    )


def stream_alerts_with_metrics(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    threshold: int = HIGH_VOLUME_THRESHOLD,
    seconds: int = WINDOW_SECONDS,
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each high-volume trade enriched with its symbol's window metrics, once the window closes.

    A single aggregation holds both sides of the join: every trade counts towards its window, and each alert also
    forms its own group. Both are emitted in the same micro-batch when the watermark passes, and the pending alerts
    of a hot symbol are spread across all state partitions.
    """
    table = open_enriched_alerts_table(feed.sparkSession, target)
    alert = F.struct(*MESSAGE_ID_FIELDS, "trade_ts", "price", "volume")
    grouping_keys = F.when(
        is_high_volume(threshold), F.array(F.lit(None), alert)
    ).otherwise(F.array(F.lit(None)))
    exploded_df = feed.withColumn("alert", F.explode(grouping_keys))
    totals = aggregate_event_time_windows(
        exploded_df, seconds, seconds, allowance_seconds, "alert"
    )

    def process_batch(closed_windows: DataFrame, _: int) -> None:
        with cached(closed_windows):
            table.append_new(_enrich_alerts(closed_windows))

    return for_each_delivery(totals, process_batch, checkpoint, interval)


def _enrich_alerts(closed_windows: DataFrame) -> DataFrame:
    join_keys = ["window_start", "symbol"]
    window_metrics = closed_windows.filter(F.col("alert").isNull()).select(
        *join_keys,
        F.col("trade_count").alias("window_trades"),
        F.col("total_volume").alias("window_volume"),
        rounded_mean(F.col("price_sum"), F.col("trade_count")).alias(
            "window_avg_price"
        ),
    )
    alerts = closed_windows.filter(F.col("alert").isNotNull()).select(
        *join_keys, "alert.*"
    )
    return lookup_join(alerts, window_metrics, *join_keys).withColumn(
        "volume_share", F.try_divide("volume", "window_volume")
    )
