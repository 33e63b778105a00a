"""Helpers for running NumPy inside Spark tasks on size-bounded blocks of rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of consecutive rows. It must return a dict of the columns in ``schema``.

    Each block holds about ``size`` bytes or list elements of column ``by``, or more if a single row exceeds that.
    A task's working memory therefore scales with the largest row rather than the partition size.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, by, size):
            yield pa.RecordBatch.from_pydict(func(block), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        lengths = length_func(batch[by]).fill_null(0).to_numpy().astype(np.int64)
        block_starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, end in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
