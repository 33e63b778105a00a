"""A non-expiring trade ID index for deduplicating incoming batches without scanning the trade history."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.joins import max_broadcast_rows, without_known
from tickloom.sources import files

MERGE_EVERY = 16
MAX_PROBED_RANGES = 128

# A batch too large to broadcast is a bulk load, unless the ratio of index rows to batch rows exceeds this value.
_BULK_RATIO = 32
_CONFIRMED = "_confirmed"
_PREFIX_LENGTHS = range(1, 25)
_ROWS_PER_FILE = 2_000_000
_SMALL_PAGES = {
    "parquet.page.row.count.limit": 1_024,
    "parquet.enable.dictionary": False,
}


class _Segment(NamedTuple):
    """A Parquet directory holding the IDs appended under sequence numbers ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class IdIndex:
    """Parquet files sorted by ``trade_id``, with small pages so lookups read only pages that may match.

    Each append writes a segment. Tiered merging keeps the segment count low: every 16th append also merges the
    segments written since the last such merge, as does every 256th, and so on. ``schema`` may add columns to the ID.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str = "trade_id string"
    ):
        self._spark = spark
        self._location = location
        self._schema = StructType.fromDDL(schema)
        self._written: list[tuple[int, files.ManagedDirectory]] = []

    def read(self) -> DataFrame:
        return self._read(self._live_segments())

    def is_current(self) -> bool:
        """Return whether the index has been written to and the most recently started write was committed."""
        segments = self._live_segments()
        return bool(segments) and segments[0].last == self._last_begun()

    def without_known(
        self, batch_df: DataFrame, counts: Column | None = None
    ) -> DataFrame:
        """Drop rows of the cached ``batch_df`` whose ID is indexed. ``counts`` optionally filters the index entries.

        Bulk loads scan a single ID range, since computing and evaluating finer ranges costs more than it saves.
        """
        if not (segments := self._live_segments()):
            return batch_df
        index_df = self._read(segments)
        row_count = batch_df.count()
        is_bulk = (
            row_count > max_broadcast_rows(self._spark)
            and index_df.count() <= _BULK_RATIO * row_count
        )
        pruned_df = index_df.filter(
            _build_range_predicate(
                _compute_id_ranges(
                    batch_df, 0 if is_bulk else _choose_prefix_length(batch_df)
                )
            )
        )
        return without_known(
            batch_df,
            pruned_df if counts is None else pruned_df.filter(counts),
            "trade_id",
            row_count,
        )

    @contextmanager
    def adding(
        self, entries_df: DataFrame, row_count: int | None = None
    ) -> Iterator[None]:
        """Stage ``entries_df`` and commit it when the block exits. If the block raises, the index is left stale."""
        seq_no, merge_span = self._last_begun() + 1, 1
        while seq_no % (merge_span * MERGE_EVERY) == 0:
            merge_span *= MERGE_EVERY
        # The first segment may hold the full history, so only compaction merges it.
        to_merge = [
            segment
            for segment in self._live_segments()
            if segment.first > max(seq_no - merge_span, 1)
        ]
        first_seq = min([seq_no, *[segment.first for segment in to_merge]])
        if to_merge:
            entries_df = entries_df.to(self._schema).union(self._read(to_merge))
            row_count = None
        segment_dir = self._write(first_seq, seq_no, entries_df, row_count)
        yield
        self._confirm(segment_dir, first_seq)

    def replace(self, entries_df: DataFrame) -> None:
        """Replace the entire index with ``entries_df``."""
        self._confirm(self._write(1, self._last_begun() + 1, entries_df), 1)

    def outdate(self) -> None:
        """Mark the index as stale when writes bypass it. It must then be rebuilt."""
        if self.is_current():
            seq_no = self._last_begun() + 1
            self._begin(seq_no, seq_no)

    def compact(self) -> files.CompactionStats:
        """Merge the live segments into one. A stale index remains stale.

        An oldest segment exceeding ``_ROWS_PER_FILE`` is skipped until the newer ones total at least as many rows.
        """
        counts_before = files.count_files_and_rows(self.read())
        segments = self._live_segments()
        _, row_count = counts_before
        if row_count > _ROWS_PER_FILE:
            oldest_count = self._read(segments[-1:]).count()
            if oldest_count > max(_ROWS_PER_FILE, row_count - oldest_count):
                segments = segments[:-1]
                row_count = row_count - oldest_count
        if len(segments) > 1:
            first_seq = segments[-1].first
            self._confirm(
                self._write(
                    first_seq, segments[0].last, self._read(segments), row_count
                ),
                first_seq,
            )
        return files.CompactionStats(
            self._location, *counts_before, *files.count_files_and_rows(self.read())
        )

    def _begin(self, first_seq: int, last_seq: int) -> files.ManagedDirectory:
        return files.ManagedDirectory(
            self._spark, f"{self._location}/ids-{first_seq}-{last_seq}"
        )

    def _write(
        self, first_seq: int, last_seq: int, df: DataFrame, row_count: int | None = None
    ) -> files.ManagedDirectory:
        file_count = (
            1 + (df.count() if row_count is None else row_count) // _ROWS_PER_FILE
        )
        df = (
            df.to(self._schema)
            .repartitionByRange(file_count, "trade_id")
            .sortWithinPartitions("trade_id")
        )
        segment_dir = self._begin(first_seq, last_seq)
        segment_dir.write(df, **_SMALL_PAGES)
        return segment_dir

    def _confirm(self, segment_dir: files.ManagedDirectory, first_seq: int) -> None:
        """Commit a segment and delete any superseded segments written by this instance."""
        files.make_dir(self._spark, f"{segment_dir.location}/{_CONFIRMED}")
        while self._written and self._written[-1][0] >= first_seq:
            self._written.pop()[1].remove()
        self._written.append((first_seq, segment_dir))

    def _segments(self, pattern: str) -> list[_Segment]:
        dir_names = [
            path.split("/")[0]
            for path in files.glob_paths(self._spark, self._location, pattern)
        ]
        return [
            _Segment(*map(int, dir_name.split("-")[1:3]), dir_name)
            for dir_name in dir_names
        ]

    def _last_begun(self) -> int:
        return max((segment.last for segment in self._segments("ids-*")), default=0)

    def _live_segments(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded, newest first."""
        live_segments = []
        for segment in sorted(
            self._segments(f"ids-*/{_CONFIRMED}"),
            key=lambda seg: (-seg.last, seg.first),
        ):
            if not live_segments or segment.last < live_segments[-1].first:
                live_segments.append(segment)
        return live_segments

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        return files.read_parquet(
            self._spark,
            self._schema,
            [f"{self._location}/{seg.folder}" for seg in segments],
        )


def _choose_prefix_length(batch_df: DataFrame) -> int:
    """Return the longest ID prefix length whose estimated cardinality is at most ``MAX_PROBED_RANGES``.

    New IDs share a long prefix, while redelivered IDs are scattered across the history. Per-prefix ranges therefore
    cover every ID in the batch and few others.
    """
    estimate_exprs = ", ".join(
        f"hll_sketch_estimate(hll_sketch_agg(left(trade_id, {n}), 8))"
        for n in _PREFIX_LENGTHS
    )
    cardinalities = batch_df.selectExpr(f"array({estimate_exprs})").first()[0]
    return max(
        (
            n
            for n, count in zip(_PREFIX_LENGTHS, cardinalities)
            if count <= MAX_PROBED_RANGES
        ),
        default=0,
    )


def _compute_id_ranges(batch_df: DataFrame, length: int) -> list[tuple[str, str]]:
    """Return the batch's sorted, hex-encoded (min, max) ID ranges, one per prefix of the given ``length``."""
    ranges_df = batch_df.groupBy(F.left("trade_id", F.lit(length))).agg(
        F.hex(F.min("trade_id")), F.hex(F.max("trade_id"))
    )
    return sorted(
        (min_id, max_id) for _, min_id, max_id in ranges_df.dropna().collect()
    )


def _build_range_predicate(ranges: Sequence[tuple[str, str]]) -> str:
    """Build a SQL predicate that binary-searches the ID ranges and can be pushed down for Parquet page skipping."""
    if not ranges:
        return "false"
    in_bounds = f"trade_id >= string(X'{ranges[0][0]}') AND trade_id <= string(X'{ranges[-1][1]}')"
    mid = len(ranges) // 2
    return (
        f"{in_bounds} AND ({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
        if mid
        else in_bounds
    )
