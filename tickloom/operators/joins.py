"""Join helpers that broadcast based on actual row counts and fall back to salting skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tickloom.session import materialize, get_parallelism

MAX_BROADCAST_SETTING = "spark.tickloom.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000

_SALT_BUCKETS_PER_TASK = 4

# A stream's hot keys are not known in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 32


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows (a key and a few numeric columns) to broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row limit. Triggers a count."""
    return df.count() <= max_broadcast_rows(df.sparkSession)


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Auto-broadcast relies on compressed file sizes, which can underestimate by 10x."""
    return df.hint("merge")


def with_join_hint(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint broadcast for a small, narrow ``df``, else sort-merge. Triggers a count unless ``row_count`` is given."""
    row_count = df.count() if row_count is None else row_count
    return (
        F.broadcast(df)
        if row_count <= max_broadcast_rows(df.sparkSession)
        else shuffled(df)
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over ``df`` as a scalar subquery for use in another projection."""
    return df.agg(F.sum(column)).scalar()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    *keys: str,
    row_counts: str | None = None,
    as_large_as: DataFrame | None = None,
) -> DataFrame:
    """Inner join a large, possibly skewed ``df`` to a narrow ``lookup`` with one or a few rows per key.

    ``row_counts`` optionally names a ``lookup`` column with the approximate number of ``df`` rows per key,
    which avoids scanning ``df`` for hot keys. If the lookup collects rows into arrays, pass its source
    DataFrame as ``as_large_as`` so that the broadcast check counts the source rows instead.
    """
    if can_broadcast(lookup if as_large_as is None else as_large_as):
        return df.join(F.broadcast(lookup), list(keys))

    # Too large to broadcast: salt the join key and replicate the lookup rows to each salt bucket.
    if df.isStreaming:
        df, lookup = (
            side.withColumn("_lanes", F.lit(_STREAM_SALT_BUCKETS))
            for side in (df, lookup)
        )
    else:
        key_counts = (
            lookup.select(*keys, F.col(row_counts).alias("count"))
            if row_counts
            else _count_duplicate_keys(df, keys)
        )
        hot_keys = F.broadcast(_allocate_salt_buckets(key_counts, keys))
        df, lookup = (
            side.join(hot_keys, list(keys), "left").fillna(1, ["_lanes"])
            for side in (df, lookup)
        )
    # Hashing the input partition id spreads identical rows. Unlike a random salt, it is stable across task retries.
    salt = F.xxhash64(
        F.spark_partition_id(), *[df[index] for index in _atomic_column_indices(df)]
    )
    salted = df.withColumn("_lane", F.pmod(salt, "_lanes")).drop("_lanes")
    replicated = lookup.withColumn(
        "_lane", F.explode(F.expr("sequence(0, _lanes - 1)"))
    ).drop("_lanes")
    return salted.join(shuffled(replicated), [*keys, "_lane"]).drop("_lane")


def _count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.groupBy(*keys).count().filter(F.col("count") > 1))


def _atomic_column_indices(df: DataFrame) -> list[int]:
    return [
        index
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, AtomicType)
    ]


def _allocate_salt_buckets(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate salt buckets to hot keys by row share. The result has fewer keys than the total bucket count."""
    total_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(key_counts.sparkSession)
    num_buckets = F.ceil(
        F.try_divide("count", grand_total(key_counts, "count")) * total_buckets
    )
    return (
        key_counts.select(*keys, num_buckets.alias("_lanes"))
        .filter(F.col("_lanes") > 1)
        .distinct()
    )


def without_known(
    incoming: DataFrame,
    existing: DataFrame,
    key: str | list[str],
    row_count: int | None = None,
) -> DataFrame:
    """Anti-join ``incoming`` against ``existing``, which may be much larger.

    A small incoming batch is broadcast, which avoids shuffling the existing keys.
    ``incoming`` is read more than once and should be cached. It is counted unless ``row_count`` is given.
    """
    row_count = incoming.count() if row_count is None else row_count
    existing = existing.select(key)
    if row_count > max_broadcast_rows(incoming.sparkSession):
        return incoming.join(shuffled(existing), key, "left_anti")
    duplicate_keys = existing.join(
        F.broadcast(incoming.select(key)), key, "left_semi"
    ).distinct()
    return incoming.join(F.broadcast(duplicate_keys), key, "left_anti")
