"""Resolve location strings passed to jobs or the CLI into topics and tables.

- ``kafka://servers/topic?option=value`` is a Kafka topic.
- ``jdbc:...#table`` is a database table.
- Anything else is a directory on a file system accessible to Spark.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.messages import decode_trades
from tickloom.schemas import FEED_SCHEMA, STORED_METRIC_SCHEMA
from tickloom.sources import files
from tickloom.sources.database import DatabaseMetricsTable, DatabaseTradeTable
from tickloom.sources.tables import MetricsTable, TradeTable, get_latest_revisions
from tickloom.sources.topics import (
    ParquetTopic,
    JsonLinesSink,
    KafkaTopic,
    MessageSink,
    PartitionOffsets,
    Topic,
)

TradeSink = TradeTable | DatabaseTradeTable
MetricsSink = MetricsTable | DatabaseMetricsTable


def open_topic(location: str, num_partitions: int | None = None) -> Topic:
    """Open a topic. ``num_partitions`` only applies when publishing to a directory; Kafka sets it at topic creation."""
    return _parse_kafka_location(location) or ParquetTopic(
        location, partitions=num_partitions or ParquetTopic.partitions
    )


def open_sink(location: str) -> MessageSink:
    """Open a sink for unkeyed JSON messages."""
    return _parse_kafka_location(location) or JsonLinesSink(location)


def open_trade_table(spark: SparkSession, location: str) -> TradeSink:
    """Open the trade table, creating it if it does not exist."""
    jdbc_args = _parse_database_location(location)
    table = (
        DatabaseTradeTable(spark, *jdbc_args)
        if jdbc_args
        else TradeTable(spark, location)
    )
    table.create()
    return table


def open_metrics_table(spark: SparkSession, location: str) -> MetricsSink:
    """Open the metrics table, creating it if it does not exist."""
    jdbc_args = _parse_database_location(location)
    table = (
        DatabaseMetricsTable(spark, *jdbc_args)
        if jdbc_args
        else MetricsTable(spark, location)
    )
    table.create()
    return table


def read_trades(spark: SparkSession, location: str) -> DataFrame:
    """Read trades from a database table, trade table or Parquet path. A missing path yields an empty DataFrame."""
    if jdbc_args := _parse_database_location(location):
        return (
            DatabaseTradeTable(spark, *jdbc_args)
            .read()
            .to(StructType.fromDDL(TradeTable.SCHEMA))
        )
    table = TradeTable(spark, location)
    return (
        table.read()
        if table.has_trades()
        else files.read_parquet_if_present(spark, TradeTable.SCHEMA, location)
    )


def open_history(spark: SparkSession, location: str) -> TradeTable | DataFrame:
    """Return the trade table at ``location``, which supports reads by day, or fall back to :func:`read_trades`."""
    table = TradeTable(spark, location)
    return (
        table
        if not _parse_database_location(location) and table.has_trades()
        else read_trades(spark, location)
    )


def read_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Read the current window metrics from a database table, metrics table or Parquet path."""
    if jdbc_args := _parse_database_location(location):
        return (
            DatabaseMetricsTable(spark, *jdbc_args)
            .read()
            .to(StructType.fromDDL(STORED_METRIC_SCHEMA))
        )
    if (table := MetricsTable(spark, location)).has_rows():
        return table.read()
    return get_latest_revisions(
        files.read_parquet_if_present(spark, MetricsTable.SCHEMA, location)
    )


def read_trade_stream(
    spark: SparkSession,
    location: str,
    checkpoint_dir: str,
    offsets: PartitionOffsets | None = None,
    typed: bool = False,
) -> DataFrame:
    """Stream valid trades from a topic. If ``typed``, read a directory of trade records instead of JSON messages."""
    if typed:
        return ParquetTopic(location, FEED_SCHEMA).subscribe(
            spark, checkpoint_dir, offsets
        )
    return decode_trades(open_topic(location).subscribe(spark, checkpoint_dir, offsets))


def _parse_kafka_location(location: str) -> KafkaTopic | None:
    url = urlsplit(location)
    if url.scheme != "kafka":
        return None
    options = dict(parse_qsl(url.query))
    num_partitions = int(options.pop("partitions")) if "partitions" in options else None
    return KafkaTopic(url.netloc, url.path.strip("/"), num_partitions, options)


def _parse_database_location(location: str) -> tuple[str, str] | None:
    if not location.startswith("jdbc:"):
        return None
    url, separator, table_name = location.rpartition("#")
    if not separator:
        raise ValueError("A database location must end in #table.")
    return url, table_name
