"""Streaming rolling features and anomaly detection, with each symbol's trades processed in arrival order.

A stateful function keyed by symbol would send all of a hot symbol's trades through one task. To avoid this skew, each
micro-batch is prepended with every symbol's saved lookback rows and run through the sliced batch operators.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.detection import (
    SCORED_FIELDS,
    detect_anomalies,
    filter_models_for_trades,
)
from tickloom.operators.features import LOOKBACK_ROWS, trade_features
from tickloom.operators.filters import filter_complete
from tickloom.operators.listings import newest_first
from tickloom.operators.ordered import top_n_per_key
from tickloom.schemas import MESSAGE_ID_FIELDS, ARRIVAL_ORDER, ARRIVAL_SCHEMA, FEATURES
from tickloom.session import cached
from tickloom.sources.stores import ModelStore
from tickloom.sources.tables import DayPartitionedTable
from tickloom.sources.versions import RECENT_VERSIONS, VersionedDirectory
from tickloom.streaming.order import OutOfOrderMonitor
from tickloom.streaming.runner import for_each_delivery

# Order by micro-batch first, even if a lagging partition later delivers a trade with an earlier arrival time.
_STREAM_ORDER = ("batch_id", *ARRIVAL_ORDER)

_TRADE_SCHEMA = f"{ARRIVAL_SCHEMA}, trade_id string, trade_ts timestamp, symbol string, price decimal(10,2), volume int"
_TAIL_SCHEMA = f"{_TRADE_SCHEMA}, total_value decimal(15,2), batch_id bigint"
_FINDING_SCHEMA = (
    f"{_TRADE_SCHEMA}, score double, price_z double, volume_z double, types string"
)
_FEATURE_SCHEMA = f"{ARRIVAL_SCHEMA}, symbol string, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def open_features_table(spark: SparkSession, location: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark, location, _FEATURE_SCHEMA, "arrived_at", MESSAGE_ID_FIELDS
    )


def open_findings_table(spark: SparkSession, location: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark, location, _FINDING_SCHEMA, "arrived_at", MESSAGE_ID_FIELDS
    )


def stream_trade_features(
    feed: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the thirteen features of every complete trade to the table at ``target``."""

    def compute_features(trades: DataFrame) -> DataFrame:
        return trade_features(trades, _STREAM_ORDER).select(
            *_STREAM_ORDER, "symbol", "features.*"
        )

    return _stream_with_recent_trades(
        feed,
        compute_features,
        open_features_table(feed.sparkSession, target),
        checkpoint,
        interval,
    )


def stream_detect_anomalies(
    feed: DataFrame,
    model_location: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Detect anomalies with the models loaded at job startup and append them to the table at ``target``."""
    models = ModelStore(feed.sparkSession, model_location).load()

    def find_anomalies(trades: DataFrame) -> DataFrame:
        return detect_anomalies(
            trades, filter_models_for_trades(trades, models), _STREAM_ORDER
        )

    return _stream_with_recent_trades(
        feed,
        find_anomalies,
        open_findings_table(feed.sparkSession, target),
        checkpoint,
        interval,
    )


def _stream_with_recent_trades(
    feed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: DayPartitionedTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    lookback_store = VersionedDirectory(
        feed.sparkSession, f"{checkpoint}/tails", _TAIL_SCHEMA, RECENT_VERSIONS
    )
    order_monitor = OutOfOrderMonitor(feed.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_trades = batch_df.withColumn("batch_id", F.lit(batch_id))
        with cached(
            incoming_trades.unionByName(lookback_store.latest(before=batch_id))
        ) as trades:
            is_new = F.col("batch_id") == batch_id
            order_monitor.check(trades.filter(is_new), batch_id)
            table.append_new(transform(trades).filter(is_new))
            lookback_store.write(
                top_n_per_key(
                    trades, ["symbol"], newest_first(_STREAM_ORDER), LOOKBACK_ROWS
                ),
                batch_id,
            )

    return for_each_delivery(
        filter_complete(feed).select(*ARRIVAL_ORDER, *SCORED_FIELDS),
        process_batch,
        checkpoint,
        interval,
    )
