"""Topic sources and sinks, backed by Kafka or by directories when no broker is available.

Messages have the columns ``partition_id``, ``msg_offset``, ``arrived_at``, ``msg_key`` and ``payload``.
A subscription without ``offsets`` starts at the earliest offset. Otherwise, the listed partitions start at the
given offset and all others at the latest, so ``LATEST_OFFSETS`` skips everything published so far.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.operators.messages import message_key
from tickloom.schemas import MESSAGE_SCHEMA, EVENT_TIME_ORDER
from tickloom.session import get_parallelism
from tickloom.sources import files
from tickloom.sources.versions import VersionedDirectory

PartitionOffsets = Mapping[int, int]
LATEST_OFFSETS: PartitionOffsets = MappingProxyType({})

# Wait for acks from all in-sync replicas, and retry up to three times without reordering messages.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
}

_KAFKA_LATEST_OFFSET = -1
# Row groups cannot be split across tasks, and at the default size a single core would decode millions of messages.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 20_000}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package, and ``partitions`` to start at specific offsets."""

    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        offsets: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. Spark itself persists the starting offsets in the job's ``checkpoint``."""
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.reader_options(spark, offsets))
            .load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options(spark)).load()
        )

    def in_sending_order(self, trades: DataFrame) -> DataFrame:
        """Sort trades by event time per Kafka partition, or per key if ``partitions`` is unknown.

        Kafka only guarantees ordering per producer, so each partition must be written by a single task.
        """
        partition_expr = (
            partition_for_key(message_key(), self.partitions)
            if self.partitions
            else message_key()
        )
        return trades.repartition(partition_expr).sortWithinPartitions(
            *EVENT_TIME_ORDER
        )

    def publish(self, messages: DataFrame) -> None:
        records = to_kafka(messages)
        if self.partitions:
            records = records.withColumn(
                "partition",
                partition_for_key(F.col("key"), self.partitions).cast("int"),
            )
        records.write.format("kafka").options(**self.writer_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once writer. The sink is not transactional, so a replayed micro-batch is republished."""
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )

    def reader_options(
        self, spark: SparkSession, offsets: PartitionOffsets | None = None
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(offsets),
            # Split the offset range of a hot partition across several tasks.
            "minPartitions": str(get_parallelism(spark)),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_PRODUCER_OPTIONS,
            **self.options,
        }

    def _starting_offsets(self, offsets: PartitionOffsets | None) -> str:
        if not offsets:
            return "earliest" if offsets is None else "latest"
        if self.partitions is None:
            raise ValueError(
                "Starting at saved positions needs the topic's number of partitions."
            )
        return json.dumps(
            {
                self.name: {
                    partition_id: offsets.get(partition_id, _KAFKA_LATEST_OFFSET)
                    for partition_id in range(self.partitions)
                }
            }
        )


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Hash a message key to a partition id. All null keys map to the same partition."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. The key is null if there is no ``msg_key`` column."""
    key = (
        F.col("msg_key")
        if "msg_key" in messages.columns
        else F.lit(None).cast("string")
    )
    return messages.select(key.alias("key"), F.col("payload").alias("value"))


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by Parquet files of messages or, with a different ``schema``, of already typed trades."""

    location: str
    schema: str = MESSAGE_SCHEMA
    partitions: int = 12

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        offsets: PartitionOffsets | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. Starting offsets are saved under ``checkpoint`` to stay fixed across restarts."""
        if not files.exists(spark, self.location):
            files.make_dir(spark, self.location)
        stream = files.stream_parquet(spark, self.schema, self.location)
        if offsets is None:
            return stream
        starting_offsets = self._pinned_start(spark, checkpoint, offsets)
        partition_array, offset_array = (
            F.lit(list(values)).cast("array<bigint>")
            for values in (starting_offsets.keys(), starting_offsets.values())
        )
        first_offset = F.map_from_arrays(partition_array, offset_array)[
            F.col("partition_id")
        ]
        return stream.filter(
            first_offset.isNull() | (F.col("msg_offset") >= first_offset)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return files.read_parquet_if_present(spark, self.schema, self.location)

    def record(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Append messages that already have a partition, offset and arrival time. Idempotent given a ``batch_name``."""
        files.write_subdir_atomically(
            messages, self.location, batch_name, **_SMALL_ROW_GROUP_OPTIONS
        )

    def in_sending_order(self, trades: DataFrame) -> DataFrame:
        """Sort trades so that offsets follow event time. Each task gets one time range across all topic partitions."""
        return trades.orderBy(*EVENT_TIME_ORDER)

    def publish(self, messages: DataFrame) -> None:
        """Append messages in order, assigning partitions by key. Offsets are increasing but not contiguous."""
        end_offset = F.coalesce(F.max("msg_offset") + 1, F.lit(0))
        offset = (
            F.lit(self.read(messages.sparkSession).agg(end_offset).first()[0])
            + F.monotonically_increasing_id()
        )
        partition = partition_for_key(F.col("msg_key"), self.partitions)
        metadata_columns = [
            partition.alias("partition_id"),
            offset.alias("msg_offset"),
            F.now().alias("arrived_at"),
        ]
        self.record(messages.select(*metadata_columns, "msg_key", "payload"))

    def _pinned_start(
        self, spark: SparkSession, checkpoint: str, offsets: PartitionOffsets
    ) -> dict[int, int]:
        schema = "partition_id bigint, next_offset bigint"
        offset_store = VersionedDirectory(spark, f"{checkpoint}/start", schema)
        if not offset_store.versions():
            offset_store.write(
                self.read(spark)
                .groupBy("partition_id")
                .agg((F.max("msg_offset") + 1).alias("next_offset"))
            )
        return {**dict(offset_store.latest().collect()), **offsets}


@dataclass(frozen=True)
class JsonLinesSink:
    """A sink for unkeyed messages, one payload per line. Spark's file sink guarantees exactly-once writes."""

    location: str

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.location)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.location).withColumnRenamed("value", "payload")


Topic = KafkaTopic | ParquetTopic
MessageSink = KafkaTopic | JsonLinesSink
