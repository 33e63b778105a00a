"""File and directory utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class CompactionStats(NamedTuple):
    """File and row counts for a scan of ``location``, before and after compaction."""

    location: str
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def count_files_and_rows(df: DataFrame) -> tuple[int, int]:
    """Return the input file count and row count of a plain file scan."""
    return len(df.inputFiles()), df.count()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_dir(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def glob_paths(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the sorted paths matching the glob ``pattern``, relative to ``location``."""
    fs, path = _resolve_hadoop_path(spark, f"{location}/{pattern}")
    matches = (status.getPath().toString() for status in fs.globStatus(path) or [])
    depth = pattern.count("/") + 1
    return sorted("/".join(full_path.split("/")[-depth:]) for full_path in matches)


def count_files_and_bytes(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a directory's file count and total size in bytes."""
    fs, path = _resolve_hadoop_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def read_parquet(
    spark: SparkSession, schema: str | StructType, locations: Sequence[str]
) -> DataFrame:
    """Recursively read Parquet files with the given schema. Return an empty DataFrame if ``locations`` is empty."""
    if not locations:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*locations, recursiveFileLookup=True)


def read_parquet_if_present(
    spark: SparkSession, schema: str | StructType, location: str
) -> DataFrame:
    return read_parquet(spark, schema, [location] if exists(spark, location) else [])


def stream_parquet(spark: SparkSession, schema: str, location: str) -> DataFrame:
    """Stream a Parquet file or directory. The file source only accepts a single file as a glob, hence the braces."""
    parent, separator, name = location.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).parquet(
        f"{parent}{separator}{{{name}}}", recursiveFileLookup=True
    )


def write_subdir_atomically(
    df: DataFrame, location: str, name: str | None = None, **options: int | bool
) -> None:
    """Write ``df`` to a hidden staging directory, then rename it so streaming readers see all files at once.

    The write is skipped if ``name`` already exists, so retries with the same name are idempotent.
    """
    staging_name = f"delivery-{uuid.uuid4().hex}"
    fs, staging_path = _resolve_hadoop_path(
        df.sparkSession, f"{location}/_{staging_name}"
    )
    _, target_path = _resolve_hadoop_path(
        df.sparkSession, f"{location}/{name or staging_name}"
    )
    if not fs.exists(target_path):
        df.write.options(**options).parquet(f"{location}/_{staging_name}")
        if not fs.rename(staging_path, target_path):
            raise OSError(f"Could not publish {target_path}.")


class ManagedDirectory:
    """A uniquely named directory created and owned by this instance. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.location = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)

    def write(self, df: DataFrame, **options: int | bool) -> None:
        """Write ``df`` to the directory as Parquet, with a ``_SUCCESS`` marker on completion."""
        options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = True
        df.write.options(**options).parquet(self.location, "append")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
