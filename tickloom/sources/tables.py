"""Append-only Parquet tables partitioned by UTC day.

Writes are idempotent: they skip rows that are already stored, so a retry after a crash or a replayed
micro-batch adds only the missing rows. Each table supports a single writer and any number of concurrent
readers.
"""

import math
import secrets
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import as_utc, utc_date
from tickloom.operators.constraints import enforce_constraints
from tickloom.operators.filters import filter_symbol
from tickloom.operators.joins import max_broadcast_rows, with_join_hint, without_known
from tickloom.operators.messages import deduplicate_trades
from tickloom.schemas import (
    MESSAGE_ID_FIELDS,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_KEY,
    METRIC_MEASURES,
    STORED_METRIC_SCHEMA,
)
from tickloom.session import cached, get_parallelism
from tickloom.sources import files
from tickloom.sources.id_index import IdIndex

MIN_ROWS_PER_FILE = 10_000
MAX_ROWS_PER_FILE = 4_000_000
# A day partition is compacted if its average file size is below this threshold.
SMALL_FILE_BYTES = 32 << 20

_PARTITION_COLUMN = "day"
# Each compaction writes full partitions to a numbered generation directory under _COMPACTED, and adds the _VERIFIED
# marker once they are verified. Later appends go to that generation's _APPENDED subdirectory.
_COMPACTED = "_compacted"
_VERIFIED = "_verified"
_APPENDED = "_appended"
# Subdirectory of a generation with the merged appends of partitions that keep their previously compacted base.
_MERGED = "_merged"


class BatchStats(NamedTuple):
    """Row count, day partitions and min/max timestamps (in epoch microseconds) of a batch."""

    rows: int
    days: list[str]
    first: int | None
    last: int | None


class DayPartitionedTable:
    """A table partitioned by the day of ``time_column``. Rows with the same ``key`` must have the same timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        time_column: str,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._location = location
        self._time = time_column
        self._key = list(key)
        self._schema = StructType.fromDDL(schema)

    def create(self) -> None:
        """Create the table if it does not exist."""
        files.make_dir(self._spark, self._location)

    def days(self) -> list[str]:
        """Return the non-empty day partitions as ISO dates in ascending order."""
        return sorted(self._folders())

    def day_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the file count and size in bytes of each partition. These change whenever its rows do."""
        sizes = {
            day: [files.count_files_and_bytes(self._spark, path) for path in paths]
            for day, paths in self._folders().items()
        }
        return {
            day: tuple(map(sum, zip(*dir_sizes))) for day, dir_sizes in sizes.items()
        }

    def read_days(self, days: Sequence[str]) -> DataFrame:
        paths_by_day = self._folders()
        return files.read_parquet(
            self._spark,
            self._schema,
            [path for day in days for path in paths_by_day.get(day, [])],
        )

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        symbol: str | None = None,
    ) -> DataFrame:
        """Read the rows in ``[since, until)``. Other partitions are pruned before their files are listed."""
        days, in_range = self.days(), F.lit(True)
        if since:
            days = [day for day in days if day >= as_utc(since).date().isoformat()]
            in_range &= F.col(self._time) >= F.lit(as_utc(since))
        if until:
            days = [day for day in days if day <= as_utc(until).date().isoformat()]
            in_range &= F.col(self._time) < F.lit(as_utc(until))
        df = self.read_days(days).filter(in_range)
        return df if symbol is None else filter_symbol(df, symbol)

    def extent_of(self, df: DataFrame) -> BatchStats:
        micros = F.unix_micros(self._time)
        days = F.collect_set(utc_date(self._time)).cast("array<string>")
        return BatchStats(
            *df.agg(F.count("*"), days, F.min(micros), F.max(micros)).first()
        )

    def read_within(self, stats: BatchStats) -> DataFrame:
        """Read the stored rows in a batch's partitions and time range. Only these can share a key with it."""
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(micros).cast("bigint"))
            for micros in (stats.first, stats.last)
        )
        return self.read_days(stats.days).filter(
            F.col(self._time).between(min_ts, max_ts)
        )

    def read_matching(self, batch_df: DataFrame, stats: BatchStats) -> DataFrame:
        """Read the stored rows whose key is in a cached batch. For a small batch, unmatched rows are not shuffled."""
        return self.read_within(stats).join(
            with_join_hint(batch_df.select(self._key), stats.rows),
            self._key,
            "left_semi",
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicates. Missing columns are filled with null."""
        generations = self._generations()
        self._write(
            df, f"{generations[-1]}/{_APPENDED}" if generations else self._location
        )

    def append_batch(self, df: DataFrame, row_count: int) -> None:
        """:meth:`append` a batch of at most ``row_count`` rows in a few files, instead of one per task and day.

        A batch small enough to broadcast must have used a broadcast join, as its last stage is coalesced to few tasks.
        """
        file_count = max(1, math.ceil(row_count / MIN_ROWS_PER_FILE))
        if row_count <= max_broadcast_rows(self._spark):
            self.append(df.coalesce(file_count))
        else:
            num_partitions = max(
                min(file_count, get_parallelism(self._spark)),
                math.ceil(row_count / MAX_ROWS_PER_FILE),
            )
            self.append(df.repartitionByRange(num_partitions, self._time, *self._key))

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not stored yet. ``df`` must already be deduplicated."""
        if not self.days():
            self.append(df)
            return
        with cached(df):
            stats = self.extent_of(df)
            if stats.rows:
                self.append_batch(
                    without_known(df, self.read_within(stats), self._key, stats.rows),
                    stats.rows,
                )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> files.CompactionStats:
        """Compact partitions with many small files, applying ``transform`` if given. The writer must be stopped.

        Readers switch to the new files atomically, and only after checksum verification. The old files are retained,
        so it is safe to interrupt. Without a ``transform``, a large, previously compacted partition has only its
        appended files merged, until they have doubled its size.
        """
        counts_before = files.count_files_and_rows(self.read())
        fragmented_days = {
            day
            for day, (file_count, size) in self.day_sizes().items()
            if file_count > 1 + size // SMALL_FILE_BYTES
        }
        days_to_compact = sorted(fragmented_days & self._appended_days())
        if days_to_compact:
            generation = f"{self._location}/{_COMPACTED}/{len(self._generations()):06d}-{uuid.uuid4().hex[:12]}"
            paths_by_day = self._folders()
            incremental_days = (
                []
                if transform
                else [
                    day
                    for day in days_to_compact
                    if self._is_mostly_compacted(*paths_by_day[day])
                ]
            )
            if full_rewrite_days := [
                day for day in days_to_compact if day not in incremental_days
            ]:
                df = self.read_days(full_rewrite_days)
                self._write_verified(
                    transform(df).to(self._schema) if transform else df, generation
                )
            if appended_paths := [
                path for day in incremental_days for path in paths_by_day[day][1:]
            ]:
                df = files.read_parquet(self._spark, self._schema, appended_paths)
                self._write_verified(df, f"{generation}/{_MERGED}")
            files.make_dir(self._spark, f"{generation}/{_VERIFIED}")
        return files.CompactionStats(
            self._location,
            *counts_before,
            *(
                files.count_files_and_rows(self.read())
                if days_to_compact
                else counts_before
            ),
        )

    def _is_mostly_compacted(self, base_path: str, *appended_paths: str) -> bool:
        """Return whether a partition's base is compacted and exceeds both ``SMALL_FILE_BYTES`` and its appends' total size."""
        base_size, *appended_sizes = (
            files.count_files_and_bytes(self._spark, path)[1]
            for path in (base_path, *appended_paths)
        )
        return (
            base_size > max(SMALL_FILE_BYTES, sum(appended_sizes))
            and base_path.rpartition("/")[0] in self._generations()
        )

    def _write_verified(self, df: DataFrame, parent_dir: str) -> None:
        self._write(
            df.repartitionByRange(
                utc_date(self._time), *self._file_order(), *self._key
            ),
            parent_dir,
        )
        written_df = files.read_parquet(
            self._spark, self._schema, list(self._day_folders(parent_dir).values())
        )
        if _checksum(written_df) != _checksum(df):
            raise OSError(
                f"The files in {parent_dir} differ from the table, which was left as it is."
            )

    def _generations(self) -> list[str]:
        markers = files.glob_paths(
            self._spark, self._location, f"{_COMPACTED}/*/{_VERIFIED}"
        )
        return [
            f"{self._location}/{marker.removesuffix(f'/{_VERIFIED}')}"
            for marker in markers
        ]

    def _folders(self) -> dict[str, list[str]]:
        """Map each day to its directories: the latest compacted base, if any, followed by later appends."""
        paths_by_day = defaultdict(
            list,
            {day: [path] for day, path in self._day_folders(self._location).items()},
        )
        for generation in self._generations():
            paths_by_day.update(
                {day: [path] for day, path in self._day_folders(generation).items()}
            )
            for day, path in self._day_folders(f"{generation}/{_MERGED}").items():
                paths_by_day[day][1:] = [path]
            for day, path in self._day_folders(f"{generation}/{_APPENDED}").items():
                paths_by_day[day].append(path)
        return paths_by_day

    def _appended_days(self) -> set[str]:
        """Return the days that were appended to since their last compaction."""
        compacted_dirs = {
            parent_dir
            for generation in self._generations()
            for parent_dir in (generation, f"{generation}/{_MERGED}")
        }
        return {
            day
            for day, paths in self._folders().items()
            if paths[-1].rpartition("/")[0] not in compacted_dirs
        }

    def _day_folders(self, parent_dir: str) -> dict[str, str]:
        names = files.glob_paths(self._spark, parent_dir, f"{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{parent_dir}/{name}"
            for name in names
        }

    def _file_order(self) -> list[str]:
        return [name for name in ("symbol", self._time) if name in self._schema.names]

    def _write(self, df: DataFrame, parent_dir: str) -> None:
        """Write ``df`` partitioned by day, sorting each file so that reads can skip Parquet pages."""
        dated_df = df.to(self._schema).withColumn(
            _PARTITION_COLUMN, utc_date(self._time)
        )
        writer = (
            dated_df.sortWithinPartitions(_PARTITION_COLUMN, *self._file_order())
            .write.mode("append")
            .partitionBy(_PARTITION_COLUMN)
        )
        # With the default attempt id, this write would also commit task output left behind by a killed job.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(parent_dir)


def _checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum of the rows. Collisions are extremely unlikely."""
    hashes = df.select(
        F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias("hash")
    )
    # Sum the signed 32-bit halves as plain integers; summing full hashes would need slow, wide decimals.
    return hashes.selectExpr(
        "count(*)", "sum(hash >> 32)", "sum((hash << 32) >> 32)"
    ).first()


def open_quarantine_table(spark: SparkSession, location: str) -> DayPartitionedTable:
    """Open the table of rejected messages and their reject reasons, one row per message."""
    return DayPartitionedTable(
        spark,
        location,
        f"{MESSAGE_SCHEMA}, reject_reason string",
        "arrived_at",
        MESSAGE_ID_FIELDS,
    )


class TradeTable:
    """The trade history, deduplicated by id across all day partitions. The first stored trade is never replaced.

    A write fails on a null in any trade field except the label, which defaults to false if its column is missing.
    Batches are deduplicated against an id index, which is rebuilt from the table whenever it is missing or a
    write bypassed it. Ingested trades retain the ``partition_id`` and ``msg_offset`` of their source message.
    """

    SCHEMA = f"{HISTORY_SCHEMA}, partition_id bigint, msg_offset bigint"

    def __init__(self, spark: SparkSession, location: str):
        self._table = DayPartitionedTable(
            spark, location, self.SCHEMA, "trade_ts", ["trade_id"]
        )
        self._ids = IdIndex(spark, f"{location}/_ids")

    def create(self) -> None:
        self._table.create()

    def has_trades(self) -> bool:
        return bool(self._table.days())

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        symbol: str | None = None,
    ) -> DataFrame:
        """Read the stored trades, optionally filtered by time range and symbol."""
        return self._table.read(since, until, symbol)

    def read_last_days(self, min_rows: int, symbol: str | None = None) -> DataFrame:
        """Read enough of the latest partitions to cover ``min_rows`` trades, avoiding a full table scan."""
        days, num_days = self._table.days(), 1
        while True:
            df = self._table.read_days(days[-num_days:])
            df = df if symbol is None else filter_symbol(df, symbol)
            if num_days >= len(days) or df.count() >= min_rows:
                return df
            num_days *= 2

    def read_days(self, days: Sequence[str]) -> DataFrame:
        return self._table.read_days(days)

    def day_sizes(self) -> dict[str, tuple[int, int]]:
        return self._table.day_sizes()

    def keys(self) -> DataFrame:
        return self.read().select("trade_id")

    def load_history(self, history: DataFrame) -> None:
        """Backfill missing trades from a table with unique ids, preserving their row ids and insert times."""
        self._ids.outdate()
        if self.has_trades():
            row_count = history.count()
            self._table.append_batch(
                enforce_constraints(
                    without_known(history, self.keys(), "trade_id", row_count)
                ),
                row_count,
            )
        else:
            self._table.append(enforce_constraints(history))

    def append_trades(self, incoming_trades: DataFrame) -> None:
        """Append the earliest-arriving trade for each new id, setting ``created_at`` to the insert time."""
        trades = deduplicate_trades(incoming_trades).withColumn(
            "created_at", F.current_timestamp()
        )
        if not self.has_trades():
            self.load_history(trades)
            return
        if not self._ids.is_current():
            self._ids.replace(self.keys())
        with cached(trades), cached(self._ids.without_known(trades)) as new_trades:
            if row_count := new_trades.count():
                with self._ids.adding(new_trades, row_count):
                    self._table.append_batch(enforce_constraints(new_trades), row_count)

    def compact(self) -> list[files.CompactionStats]:
        """Compact the small files of the table and its id index."""
        return [self._table.compact(), self._ids.compact()]


class MetricsTable:
    """Window metrics with one current row per window and symbol.

    Parquet files are immutable, and rewriting a partition for each micro-batch would not scale. Updates are therefore
    merge-on-read: they are appended with a higher ``revision``, and :meth:`read` returns the latest for each key.
    """

    SCHEMA = f"{STORED_METRIC_SCHEMA}, revision int"

    def __init__(self, spark: SparkSession, location: str):
        self._table = DayPartitionedTable(
            spark, location, self.SCHEMA, "window_start", METRIC_KEY
        )

    def create(self) -> None:
        self._table.create()

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        symbol: str | None = None,
    ) -> DataFrame:
        """Read the latest revision of each key, optionally filtered by window start time and symbol."""
        return get_latest_revisions(self._table.read(since, until, symbol))

    def load_history(self, history: DataFrame) -> None:
        """Backfill missing rows from a table with unique keys, preserving their row ids and insert times."""
        self._table.append_new(history.withColumn("revision", F.lit(0)))

    def has_rows(self) -> bool:
        return bool(self._table.days())

    def keys(self) -> DataFrame:
        """Return the stored keys, possibly with duplicates."""
        return self._table.read().select(*METRIC_KEY)

    def upsert_metrics(
        self, metrics: DataFrame, stats: BatchStats | None = None
    ) -> None:
        """Insert new keys and update all measures of existing ones, preserving ``row_id`` and ``created_at``.

        Unchanged rows are skipped. Passing precomputed ``stats`` saves a pass over the data.
        """
        with cached(metrics):
            stats = stats or self._table.extent_of(metrics)
            if stats.rows:
                changes = _build_next_revisions(
                    metrics, self._table.read_matching(metrics, stats), stats.rows
                )
                self._table.append_batch(changes, stats.rows)

    def compact(self) -> files.CompactionStats:
        """Compact small files and drop the superseded revisions in them."""
        return self._table.compact(
            lambda revisions: get_latest_revisions(revisions).withColumn(
                "revision", F.lit(0)
            )
        )


def _build_next_revisions(
    metrics: DataFrame, revisions: DataFrame, row_count: int
) -> DataFrame:
    measures = F.struct(*METRIC_MEASURES)
    stored = F.col("stored")
    latest_revision = F.max(
        F.struct("revision", "row_id", "created_at", measures.alias("measures"))
    )
    metadata_columns = {
        "row_id": stored["row_id"],
        "created_at": F.when(stored.isNull(), F.current_timestamp()).otherwise(
            stored["created_at"]
        ),
        "revision": F.coalesce(stored["revision"] + 1, F.lit(0)),
    }
    current_df = revisions.groupBy(*METRIC_KEY).agg(latest_revision.alias("stored"))
    return (
        metrics.join(with_join_hint(current_df, row_count), list(METRIC_KEY), "left")
        .filter(~measures.eqNullSafe(stored["measures"]))
        .withColumns(metadata_columns)
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each key. The table is not shuffled as long as few rows are superseded."""
    revision = F.col("revision")
    superseded_df = revisions.filter(revision > 0).select(
        *METRIC_KEY, (revision - 1).alias("revision")
    )
    return (
        revisions.join(
            with_join_hint(superseded_df), superseded_df.columns, "left_anti"
        )
        .select(*revisions.columns)
        .drop("revision")
    )
