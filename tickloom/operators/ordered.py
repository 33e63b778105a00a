"""Running aggregates, row numbers and top-N queries that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.slices import IS_OVERLAP_COL, SLICE_COL, Slices
from tickloom.session import get_parallelism

_TOP_N_SALT_BUCKETS = 1024


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``. ``fold`` must accept its own partial results; ``merge`` combines two."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: acc + x)


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key: Sequence[str] = (),
    row_count: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, including the current row, per non-null ``key`` in ascending ``order_by`` order.

    Each slice computes a local window aggregate and merges in the total of the preceding slices. ``df`` is read
    more than once, so materialize it first if it is expensive. Passing ``row_count`` saves one scan.
    """
    slices = Slices.of(df, [*key, *order_by], row_count=row_count)
    sliced = slices.assign(df).drop(IS_OVERLAP_COL)
    running_window = (
        Window.partitionBy(*key, SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = slices.gather(sliced).withColumns(
        {
            name: agg.fold(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )
    if not slices.cut_count:
        return partials.drop(SLICE_COL)

    # Only a slice's first key can continue from an earlier slice, so this has at most one row per boundary.
    prefix_totals = F.broadcast(_slice_prefix_totals(sliced, key, aggregates))
    merged_cols = []
    for name, agg in aggregates.items():
        prefix = F.col("_earlier")[name]
        partial = F.col(name)
        merged_cols.append(
            F.coalesce(agg.merge(prefix, partial), partial, prefix).alias(name)
        )
    return partials.join(prefix_totals, [SLICE_COL, *key], "left").select(
        *df.columns, *merged_cols
    )


def _slice_prefix_totals(
    sliced: DataFrame, key: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    totals = sliced.groupBy(SLICE_COL, *key).agg(
        *[agg.fold(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    key_window = Window.partitionBy(*key).orderBy(SLICE_COL)
    prefix_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix = F.struct(
        *[
            agg.fold(F.col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    return (
        totals.select(
            SLICE_COL,
            *key,
            prefix.alias("_earlier"),
            F.row_number().over(key_window).alias("_part"),
        )
        .filter(F.col("_part") > 1)
        .drop("_part")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    key: Sequence[str] = (),
    as_type: str = "bigint",
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per ``key``, ascending by ``order_by``. Negate a numeric column to sort descending."""
    numbered = with_running_aggregates(
        df, order_by, key, row_count, **{output_col: running_count()}
    )
    return numbered.withColumn(output_col, F.col(output_col).cast(as_type))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task keeps only its local first row per key before the shuffle."""
    return _rank_and_limit(df, key, order_by, 1, "_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "row_no",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``output_col``.

    Each input task emits up to ``limit`` rows for a hot key. With many tasks this can still overload a single
    reducer, so candidates are first reduced within salt buckets. Salting does not affect the result.
    """
    salted = df.withColumn(
        "_lane", F.pmod(F.spark_partition_id(), F.lit(_TOP_N_SALT_BUCKETS))
    )
    candidates = _rank_and_limit(
        salted, [*key, "_lane"], order_by, limit, output_col
    ).drop("_lane", output_col)
    # A fixed partition count keeps the small result distributed for expensive per-key work, such as training.
    return _rank_and_limit(
        candidates.repartition(get_parallelism(df.sparkSession), *key),
        key,
        order_by,
        limit,
        output_col,
    )


def global_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "row_no",
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def _rank_and_limit(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
