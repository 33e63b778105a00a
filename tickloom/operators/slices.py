"""Balanced range partitions (slices) that let ordered operations split a symbol across tasks.

A window partitioned by symbol is bottlenecked by the busiest symbol, and fixed time buckets are skewed by bursts.
Rows are instead split at sampled quantiles of the full sort key, so slices have roughly equal
row counts regardless of the symbol and time distribution. The boundaries are literals in the query plan,
so slice assignment is deterministic across task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tickloom.session import materialize, get_parallelism

SLICE_COL = "_slice"
IS_OVERLAP_COL = "_borrowed"

MIN_ROWS_SETTING = "spark.tickloom.minRowsPerSlice"
DEFAULT_MIN_ROWS = 1_000
TARGET_ROWS_PER_SLICE = 4_000_000
SAMPLED_KEYS_PER_SLICE = 128
SAMPLED_KEYS_PER_TASK = 100_000

_SORT_KEY_COL = "_sort_key"
# The bits of monotonically_increasing_id() that hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class Slices:
    """Range partition boundaries over a DataFrame's sort key. Create with :meth:`of`.

    ``cuts`` holds the lower bound of every slice except the first. At each boundary, rows at or above its
    ``lent_from`` entry are replicated to the next slice, and rows below ``lent_until`` to the previous slice.
    """

    key: Column
    cut_count: int = 0
    cuts: Column | None = None
    lent_from: Column | None = None
    lent_until: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        before: int = 0,
        after: int = 0,
        row_count: int | None = None,
    ) -> "Slices":
        """Compute boundaries from a sample sorted ascending by ``order_by``. Counts ``df`` if ``row_count`` is None.

        Each slice overlaps its neighbours by at least ``before`` preceding rows and ``after`` following
        rows. To guarantee this, sampled keys are deduplicated so that n keys span at least n rows.
        """
        sort_key = _sort_key(df, order_by)
        row_count = df.count() if row_count is None else row_count
        target_slices = _slice_count(df.sparkSession, row_count)
        if target_slices == 1:
            return cls(sort_key)

        sample_size = min(row_count, target_slices * SAMPLED_KEYS_PER_SLICE)
        sample = df.select(sort_key.alias(_SORT_KEY_COL)).sample(
            sample_size / row_count, seed=0
        )
        num_tasks = math.ceil(sample_size / SAMPLED_KEYS_PER_TASK)
        partitioned = (
            materialize(sample) if num_tasks > 1 else sample
        ).repartitionByRange(num_tasks, _SORT_KEY_COL)
        sorted_keys = (
            partitioned.distinct() if before or after else partitioned
        ).sortWithinPartitions(_SORT_KEY_COL)

        # Each sort task emits every nth key as a candidate boundary, along with the keys that bound its overlap.
        step = max(math.ceil(sample_size / target_slices), before + after + 1)
        offsets = {
            "cuts": 0,
            **({"lent_from": -before} if before else {}),
            **({"lent_until": after} if after else {}),
        }
        row_index = F.col("id").bitwiseAND(_ROW_INDEX_MASK)
        numbered = sorted_keys.withColumn("id", F.monotonically_increasing_id())
        candidates = numbered.filter(
            (row_index % step).isin([offset % step for offset in offsets.values()])
        )
        json_by_id = dict(candidates.select("id", F.to_json(_SORT_KEY_COL)).collect())
        interior_ids = (
            row_id
            for row_id in sorted(json_by_id)
            if row_id & _ROW_INDEX_MASK and row_id + after in json_by_id
        )
        boundary_ids = [
            row_id for row_id in interior_ids if (row_id & _ROW_INDEX_MASK) % step == 0
        ]

        def build_bounds_literal(offset: int) -> Column:
            keys_json = ",".join(
                json_by_id[boundary_id + offset] for boundary_id in boundary_ids
            )
            return F.from_json(
                F.lit(f"[{keys_json}]"),
                ArrayType(sample.schema[_SORT_KEY_COL].dataType),
            )

        return cls(
            sort_key,
            len(boundary_ids),
            **{name: build_bounds_literal(offset) for name, offset in offsets.items()},
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COL`` and replicate overlap rows to the neighbouring slice, flagged by ``IS_OVERLAP_COL``."""
        slice_id = F.col(SLICE_COL)
        sort_key = F.col(_SORT_KEY_COL)
        offset = F.col(IS_OVERLAP_COL)
        offsets = F.lit([0])
        if self.lent_from is not None:
            offsets = F.when(
                sort_key >= F.get(self.lent_from, slice_id), F.lit([0, 1])
            ).otherwise(offsets)
        if self.lent_until is not None:
            offsets = F.when(
                sort_key < F.get(self.lent_until, slice_id - 1), F.lit([0, -1])
            ).otherwise(offsets)
        sliced = self._count_cuts(
            df.withColumn(_SORT_KEY_COL, self.key),
            SLICE_COL,
            f"{{cut}} <= {_SORT_KEY_COL}",
        )
        replicated = sliced.withColumn(IS_OVERLAP_COL, F.explode(offsets)).drop(
            _SORT_KEY_COL
        )
        return replicated.withColumns(
            {SLICE_COL: slice_id + offset, IS_OVERLAP_COL: offset != 0}
        )

    def copy_to_holders(self, lookup: DataFrame, column: str) -> DataFrame:
        """Replicate each ``lookup`` row to every slice that can contain sort keys starting with ``column``."""
        slice_ranges = self._count_cuts(lookup, SLICE_COL, f"{{cut}}.k0 < {column}")
        slice_ranges = self._count_cuts(
            slice_ranges, "_last", f"{{cut}}.k0 <= {column}"
        )
        return slice_ranges.withColumn(
            SLICE_COL, F.explode(F.sequence(SLICE_COL, "_last"))
        ).drop("_last")

    def gather(self, sliced: DataFrame) -> DataFrame:
        """Repartition into one partition per slice."""
        return sliced.repartitionById(self.cut_count + 1, SLICE_COL)

    def _count_cuts(self, df: DataFrame, output_col: str, condition: str) -> DataFrame:
        """Count the leading boundaries that satisfy ``condition``, a SQL template with a ``{cut}`` placeholder.

        Uses a binary search unrolled into one projection per step, which keeps it eligible for codegen.
        """
        df = df.withColumn(output_col, F.lit(0))
        if not self.cut_count:
            return df
        df = df.withColumn("_cuts", self.cuts)
        for step in (2**bit for bit in reversed(range(self.cut_count.bit_length()))):
            predicate = condition.format(cut=f"get(_cuts, {output_col} + {step - 1})")
            df = df.withColumn(
                output_col, F.expr(f"{output_col} + IF({predicate}, {step}, 0)")
            )
        return df.drop("_cuts")


def _sort_key(df: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Build a sort key struct. Timestamps are converted to epoch microseconds for a lossless JSON round trip."""
    key_cols = []
    for index, (sort_col, field) in enumerate(
        zip(order_by, df.select(*order_by).schema)
    ):
        column = F.col(sort_col) if isinstance(sort_col, str) else sort_col
        if isinstance(field.dataType, TimestampType):
            column = F.unix_micros(column)
        key_cols.append(column.alias(f"k{index}"))
    return F.struct(*key_cols)


def _slice_count(spark: SparkSession, row_count: int) -> int:
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    effective_parallelism = min(get_parallelism(spark), row_count // min_rows)
    return max(1, effective_parallelism, math.ceil(row_count / TARGET_ROWS_PER_SLICE))
