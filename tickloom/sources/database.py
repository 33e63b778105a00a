"""JDBC trade and metrics tables for databases that support ``MERGE``, such as PostgreSQL 15.

Executors write a batch to a staging table in parallel, and one statement then merges it atomically.
Timestamps are stored in UTC without a time zone, and the trade time column is named ``timestamp``.
"""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.constraints import with_default_label
from tickloom.operators.messages import deduplicate_trades
from tickloom.schemas import METRIC_KEY, METRIC_MEASURES
from tickloom.session import get_parallelism
from tickloom.sources.tables import BatchStats

# Column names and SQL types for both tables. Reads are partitioned on the first timestamp column.
TRADE_COLUMNS = {
    "trade_id": "VARCHAR(255) NOT NULL",
    "timestamp": "TIMESTAMP NOT NULL",
    "symbol": "VARCHAR(10) NOT NULL",
    "price": "DECIMAL(10,2) NOT NULL",
    "volume": "INTEGER NOT NULL",
    "trade_type": "VARCHAR(10) NOT NULL",
    "total_value": "DECIMAL(15,2) NOT NULL",
    "is_anomaly": "BOOLEAN DEFAULT FALSE",
    "created_at": "TIMESTAMP",
}
METRIC_COLUMNS = {
    "window_start": "TIMESTAMP NOT NULL",
    "window_end": "TIMESTAMP NOT NULL",
    "symbol": "VARCHAR(10) NOT NULL",
    "avg_price": "DECIMAL(10,2)",
    "min_price": "DECIMAL(10,2)",
    "max_price": "DECIMAL(10,2)",
    "total_volume": "BIGINT",
    "trade_count": "INTEGER",
    "total_value": "DECIMAL(20,2)",
    "created_at": "TIMESTAMP",
}

MAX_CONNECTIONS = 16

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_NTZ_OPTIONS = {"preferTimestampNTZ": "true"}


class _DatabaseTable:
    columns: Mapping[str, str]
    key: Sequence[str]

    def __init__(self, spark: SparkSession, url: str, name: str):
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} is not a plain table name.")
        self._spark = spark
        self._url = url
        self._name = name
        self._times = [
            column
            for column, sql_type in self.columns.items()
            if sql_type.startswith("TIMESTAMP")
        ]

    def create(self) -> None:
        """Create the table if it does not exist."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name_variants = (self._name.lower(), self._name.upper())
            exists = any(
                metadata.getTables(None, None, name, None).next()
                for name in name_variants
            )
        if not exists:
            self._create(self._name)

    def _create(self, table_name: str) -> None:
        column_defs = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in self.columns.items()
        )
        self._execute(
            f"CREATE TABLE {table_name} ({column_defs}, PRIMARY KEY ({_quote_identifiers(self.key)}))"
        )

    def _read(self) -> DataFrame:
        """Read the table in parallel, partitioned by time range."""
        df = self._spark.read.jdbc(
            self._url,
            self._name,
            predicates=self._time_ranges(),
            properties=_TIMESTAMP_NTZ_OPTIONS,
        )
        return df.select(*self.columns).withColumns(
            {name: _from_timestamp_ntz(name) for name in self._times}
        )

    def _time_ranges(self) -> list[str]:
        """Build JDBC predicates that split the table's time range evenly. The first and last are open-ended."""
        time_col = f'"{self._times[0]}"'
        bounds_query = f"(SELECT min({time_col}) AS first_time, max({time_col}) AS last_time FROM {self._name}) span"
        min_ts, max_ts = self._spark.read.jdbc(
            self._url, bounds_query, properties=_TIMESTAMP_NTZ_OPTIONS
        ).first()
        num_partitions = self._connections() if min_ts != max_ts else 1
        boundaries = [
            min_ts + (max_ts - min_ts) * i / num_partitions
            for i in range(1, num_partitions)
        ]
        upper_bound_predicates = [
            "1 = 0",
            *[f"{time_col} < CAST('{ts}' AS TIMESTAMP)" for ts in boundaries],
            "1 = 1",
        ]
        return [
            f"NOT ({lower}) AND {upper}"
            for lower, upper in pairwise(upper_bound_predicates)
        ]

    def _merge(self, df: DataFrame, update_columns: Sequence[str] = ()) -> None:
        """Insert rows with new keys. For existing keys, update only ``update_columns``."""
        staging_table = f"{self._name}_{uuid.uuid4().hex[:12]}"
        merge_condition = " AND ".join(f't."{name}" = s."{name}"' for name in self.key)
        set_clause = ", ".join(f'"{name}" = s."{name}"' for name in update_columns)
        ntz_columns = {name: _to_timestamp_ntz(name) for name in self._times}
        staging_df = (
            df.withColumn("created_at", F.current_timestamp())
            .select(*self.columns)
            .withColumns(ntz_columns)
        )

        # A task retried after its commit violates the staging table's primary key, so the batch fails and is replayed.
        self._create(staging_table)
        try:
            staging_df.write.option("numPartitions", self._connections()).jdbc(
                self._url, staging_table, "append"
            )
            self._execute(
                f"MERGE INTO {self._name} t USING {staging_table} s ON {merge_condition} "
                + (
                    f"WHEN MATCHED THEN UPDATE SET {set_clause} "
                    if update_columns
                    else ""
                )
                + f"WHEN NOT MATCHED THEN INSERT ({_quote_identifiers(self.columns)}) VALUES ({_quote_identifiers(self.columns, 's.')})"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _connections(self) -> int:
        return min(MAX_CONNECTIONS, get_parallelism(self._spark))

    def _connect(self):
        return getattr(self._spark._jvm, "java.sql.DriverManager").getConnection(
            self._url
        )

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(statement)


class DatabaseTradeTable(_DatabaseTable):
    """Insert-only trade history, deduplicated by ``trade_id``. The first stored record is kept."""

    columns, key = TRADE_COLUMNS, ("trade_id",)

    def read(self) -> DataFrame:
        return self._read().withColumnRenamed("timestamp", "trade_ts")

    def append_trades(self, trades_df: DataFrame) -> None:
        self._merge(
            with_default_label(deduplicate_trades(trades_df)).withColumnRenamed(
                "trade_ts", "timestamp"
            )
        )


class DatabaseMetricsTable(_DatabaseTable):
    """Window metrics with one row per window and symbol."""

    columns, key = METRIC_COLUMNS, METRIC_KEY

    def read(self) -> DataFrame:
        return self._read()

    def upsert_metrics(
        self, metrics_df: DataFrame, batch_stats: BatchStats | None = None
    ) -> None:
        """Upsert metrics by window and symbol. ``batch_stats`` is ignored because the database uses its own index."""
        self._merge(metrics_df, METRIC_MEASURES)


def _from_timestamp_ntz(col_name: str) -> Column:
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, {col_name}))")


def _to_timestamp_ntz(col_name: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({col_name}), {_EPOCH})")


def _quote_identifiers(names: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)
