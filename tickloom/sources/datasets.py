"""Readers for a dataset directory, where each table is a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.operators.decoding import repartition_for_decoding
from tickloom.sources import files
from tickloom.sources.stores import ModelStore

TABLE_SCHEMAS = {
    "trades": schemas.HISTORY_SCHEMA,
    "trade_messages": schemas.MESSAGE_SCHEMA,
    "trade_feed": schemas.FEED_SCHEMA,
    "stock_metrics": schemas.STORED_METRIC_SCHEMA,
    "consumer_commits": schemas.COMMIT_SCHEMA,
    "symbol_models": schemas.MODEL_SCHEMA,
    "tracked_stocks": schemas.TRACKED_STOCK_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.location(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        return files.stream_parquet(
            self.spark, TABLE_SCHEMAS[table_name], self.location(table_name)
        )

    def message_stream(self) -> DataFrame:
        """Stream ``trade_messages`` with enough partitions to decode on all cores."""
        return repartition_for_decoding(
            self.stream("trade_messages"), self.read("trade_messages")
        )

    def trades(self) -> DataFrame:
        """Read the eight trade fields from the stored trade history."""
        return self.read("trades").select(*schemas.TRADE_FIELDS)

    def models(self) -> DataFrame:
        return ModelStore(self.spark, self.location("symbol_models")).load()
