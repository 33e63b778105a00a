"""Outlier-robust baselines using sigma clipping, which repeats the z-score test until no more values are removed.

The retained values always form an interval, so each pass needs only counts and sums. Spark aggregates each symbol's
values into a bounded number of histogram cells, and a task runs as many passes as it can compute exactly from them.
When a clipping bound falls inside a cell, Spark filters on that bound and rebuilds the histogram.
"""

import math
import sys
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.money import to_cents
from tickloom.operators.joins import lookup_join
from tickloom.operators.training import MIN_TRAINING_ROWS
from tickloom.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_DEVIATIONS = 3

# Cells are log-spaced. Values below this number each get their own cell, and every group has under 2 million cells.
CELL_RESOLUTION = 65_536

_GROUP_KEY = ["symbol", "measure_name"]
_STEP_SCHEMA = (
    "symbol string, measure_name string, n_before bigint, passes bigint, is_final boolean, "
    "low bigint, high bigint, n_kept bigint, mean double, deviation double"
)


def clipped_baselines(
    trades: DataFrame,
    min_rows: int = MIN_TRAINING_ROWS,
    resolution: int = CELL_RESOLUTION,
) -> DataFrame:
    """Compute sigma-clipped price and volume statistics per symbol. ``resolution`` affects only performance."""
    values = trades.select(
        "symbol", to_cents("price").alias("price"), F.col("volume").cast("bigint")
    )
    value_counts = (
        values.unpivot("symbol", ["price", "volume"], "measure_name", "value")
        .groupBy(*_GROUP_KEY, "value")
        .count()
    )
    steps = []
    while True:
        value_counts = materialize(value_counts)
        steps.append(
            materialize(
                _build_histogram_cells(value_counts, resolution)
                .groupBy(*_GROUP_KEY)
                .applyInArrow(_run_clipping_passes, _STEP_SCHEMA)
            )
        )
        # Only the first step sees all of a symbol's trades, so check min_rows there. Symbols below it skip later steps.
        has_enough_rows = F.col("n_before") >= (min_rows if len(steps) == 1 else 0)
        clip_bounds = (
            steps[-1]
            .filter(has_enough_rows & ~F.col("is_final"))
            .select(*_GROUP_KEY, "low", "high")
        )
        if clip_bounds.isEmpty():
            return _summarize_clipping_steps(reduce(DataFrame.union, steps)).filter(
                F.col("n_total") >= min_rows
            )
        value_counts = (
            lookup_join(value_counts, clip_bounds, *_GROUP_KEY)
            .filter("value BETWEEN low AND high")
            .drop("low", "high")
        )


def _build_histogram_cells(value_counts: DataFrame, resolution: int) -> DataFrame:
    cell = F.signum("value") * F.floor(F.log1p(F.abs("value")) * resolution)
    value = F.col("value").cast("decimal(10,0)")
    count = F.col("count").cast("decimal(15,0)")
    return value_counts.groupBy(*_GROUP_KEY, cell.alias("cell")).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("count").alias("count"),
        F.sum(count * value).alias("total"),
        F.sum(count * value * value).alias("squares"),
    )


def _run_clipping_passes(cells: pa.Table) -> pa.Table:
    """Clip one group's histogram using exact integer arithmetic until it converges or a bound splits a cell."""
    cells = cells.sort_by("least")
    cell_mins = cells["least"].to_numpy()
    cell_maxes = cells["greatest"].to_numpy()
    start, end, passes = 0, len(cells), 0
    initial_sums = retained_sums = _sums(cells)
    while True:
        count, total, sum_squares = retained_sums
        variance_numerator = count * sum_squares - total**2
        degrees_of_freedom = max(count - 1, 1)
        scaled_margin = math.isqrt(
            CLIP_DEVIATIONS**2 * count * variance_numerator // degrees_of_freedom
        )
        min_value = int(cell_mins[start])
        max_value = int(cell_maxes[end - 1])
        low = max(-((scaled_margin - total) // count), min_value)
        high = min((total + scaled_margin) // count, max_value)
        is_final = (low, high) == (min_value, max_value)
        passes += not is_final
        next_start = cell_maxes.searchsorted(low)
        next_end = cell_mins.searchsorted(high, "right")
        if is_final or cell_mins[next_start] < low or high < cell_maxes[next_end - 1]:
            break
        removed_sums = _sums(
            pa.concat_tables([cells[start:next_start], cells[next_end:end]])
        )
        start, end, retained_sums = (
            next_start,
            next_end,
            [
                current - removed
                for current, removed in zip(retained_sums, removed_sums)
            ],
        )
    step = {
        **{name: cells[name][0].as_py() for name in _GROUP_KEY},
        "n_before": initial_sums[0],
        "passes": passes,
        "is_final": is_final,
        "low": low,
        "high": high,
        "n_kept": count,
        "mean": total / count,
        "deviation": math.sqrt(variance_numerator / (count * degrees_of_freedom)),
    }
    return pa.Table.from_pylist([step])


def _sums(cells: pa.Table) -> list[int]:
    """Return the count, sum and sum of squares. Arrow sums decimals exactly, without a Python object per cell."""
    return [
        int(pc.sum(cells[name], min_count=0).as_py())
        for name in ("count", "total", "squares")
    ]


def _summarize_clipping_steps(steps: DataFrame) -> DataFrame:
    final_stats = F.any_value(
        F.when(
            F.col("is_final"), F.struct("n_kept", "mean", "deviation", "low", "high")
        ),
        True,
    )
    scale_factor = F.when(F.col("measure_name") == "price", 100.0).otherwise(1.0)
    return steps.groupBy(*_GROUP_KEY).agg(
        F.max("n_before").alias("n_total"),
        F.sum("passes").cast("int").alias("rounds"),
        final_stats["n_kept"].alias("n_kept"),
        (final_stats["mean"] / scale_factor).alias("kept_mean"),
        (final_stats["deviation"] / scale_factor).alias("kept_std"),
        (final_stats["low"] / scale_factor).alias("kept_min"),
        (final_stats["high"] / scale_factor).alias("kept_max"),
    )
