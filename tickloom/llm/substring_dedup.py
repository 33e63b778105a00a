"""Substring deduplication across documents, using content-defined chunking with a Gear rolling hash.

Chunk boundaries fall where the Gear hash of the preceding 16 bytes is the minimum within a window. Boundaries thus
depend only on local content: an insertion affects only nearby boundaries, and copies of a passage produce the same
chunks regardless of their offset. Spark then groups the chunks by digest.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import map_blocks
from tickloom.llm.corpus import (
    bind,
    doc_id,
    deduplicate_by_id,
    utf8_text,
    join_findings,
)
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

_GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([value])) >> 48 for value in range(256)], np.uint16
)
_INSIDE_WORD = np.uint32(1 << 16)
_INSIDE_CHARACTER = np.uint32(1 << 17)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# Number of spans that use as much memory as one narrow row.
_SPANS_PER_ROW = 2


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking parameters, all in UTF-8 bytes.

    Each ``window`` yields a candidate boundary, which is accepted unless the previous candidate is closer than
    ``min_chunk``. Runs of duplicate chunks are removed only if they are at least ``min_span`` long. Partial chunks at
    either end of a passage (about half a window each) are kept, so the defaults detect passages of roughly 40 words
    or more.
    """

    window: int = 64
    min_chunk: int = 12
    min_span: int = 128


def chunk_documents(
    documents: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, byte range [``start``, ``end``), 64-bit ``digest`` and ``is_echo``.

    Chunks cover the text without gaps or overlaps. They start at a word boundary if the window has one, otherwise at
    a character boundary. ``is_echo`` marks duplicates of an earlier chunk in the same text. Null or empty texts
    produce no chunks.
    """

    def chunk_block(block: pa.RecordBatch) -> dict:
        texts = block["text"].to_pylist()
        boundaries = [find_chunk_boundaries(text, settings) for text in texts]
        chunks = (
            text[start:end]
            for text, offsets in zip(texts, boundaries)
            for start, end in pairwise(offsets.tolist())
        )
        row_indices = np.repeat(
            np.arange(len(texts)), [len(offsets) - 1 for offsets in boundaries]
        )
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
            np.int64
        )
        return {
            "doc_id": block["doc_id"].take(row_indices),
            "start": np.concatenate([offsets[:-1] for offsets in boundaries]),
            "end": np.concatenate([offsets[1:] for offsets in boundaries]),
            "digest": digests,
            "is_echo": _flag_repeated_chunks(row_indices, digests),
        }

    texts = documents.select(doc_id(), utf8_text())
    return map_blocks(
        texts,
        chunk_block,
        "doc_id bigint, start int, end int, digest bigint, is_echo boolean",
    )


def remove_repeated_passages(
    documents: DataFrame,
    settings: ChunkSettings = ChunkSettings(),
    within_documents: bool = False,
) -> DataFrame:
    """Remove passages from ``text`` whose chunks also appear in a document with a lower ``doc_id``.

    Adds ``removed_spans`` (byte ranges in the original text), their total ``removed_bytes``, and ``shared_bytes``,
    which also counts passages retained because they first occur in this document. At least one copy of every chunk
    is kept. ``self_repeated_spans`` and their total ``self_repeated_bytes`` report passages that occur earlier in the
    same text, whether or not other documents contain them. Set ``within_documents`` to remove those too.

    Null or empty texts and rows with a null id are left unchanged. Rows are deduplicated by id, keeping the longest
    text. Existing columns with the same names as the output columns are overwritten.
    """
    documents = deduplicate_by_id(documents)
    chunks = chunk_documents(documents.filter(F.col("doc_id").isNotNull()), settings)
    digest_stats = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("copies"),
    )
    is_shared = F.col("first_id") < F.col("last_id")
    is_duplicate = F.col("doc_id") > F.col("first_id")
    if within_documents:
        is_shared = F.lit(True)
        is_duplicate = is_duplicate | F.col("is_echo")
    repeated_digests = materialize(
        digest_stats.filter(F.col("copies") > 1)
        .withColumn("is_shared", is_shared)
        .drop("last_id")
    )

    def collect_spans(condition: Column) -> Column:
        starts, ends = (
            F.collect_list(F.when(condition, F.col(name))) for name in ("start", "end")
        )
        return _merge_adjacent_chunks(starts, ends, settings.min_span)

    repeats_by_doc = lookup_join(
        chunks, repeated_digests, "digest", row_counts="copies"
    ).groupBy("doc_id")
    findings = repeats_by_doc.agg(
        collect_spans(is_duplicate).alias("spans"),
        collect_spans(F.col("is_echo")).alias("echoes"),
        _total_length(collect_spans(F.col("is_shared"))).alias("shared"),
    )
    findings = materialize(
        findings.filter((F.col("shared") > 0) | (F.size("echoes") > 0))
    )
    span_count = F.size("spans") + F.size("echoes")
    row_count = (
        findings.agg(F.sum(1 + F.floor(span_count / _SPANS_PER_ROW))).first()[0] or 0
    )
    return join_findings(documents, findings, row_count, _remove_spans)


def find_chunk_boundaries(
    text: bytes, settings: ChunkSettings = ChunkSettings()
) -> np.ndarray:
    """Return the chunk start offsets in ascending order, followed by the text length."""
    data = np.frombuffer(text, np.uint8)
    window = settings.window
    if len(data) <= window:
        return np.unique(np.array([0, len(data)], np.int32))

    # Vectorized form of the 16-bit recurrence hash = 2 * hash + gear[byte].
    hashes = _GEAR_TABLE.take(data[:-1])
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    cost = (
        hashes
        + (data[:-1] > ord(" ")) * _INSIDE_WORD
        + (data[1:] >> 6 == 0b10) * _INSIDE_CHARACTER
    )

    # A position is the minimum of some window if its cost equals the largest minimum of the windows containing it.
    padding = np.zeros(window - 1, np.uint32)
    minima = np.concatenate(
        [padding, _rolling_extreme(np.minimum, cost, window), padding]
    )
    candidates = np.concatenate(
        [
            [0],
            np.flatnonzero(_rolling_extreme(np.maximum, minima, window) == cost) + 1,
            [len(data)],
        ]
    )
    is_boundary = np.concatenate(
        [[True], np.diff(candidates[:-1]) >= settings.min_chunk, [True]]
    )

    # In text with a short repeat period, all candidates are too close together. Split it about once per window.
    boundaries = candidates[is_boundary]
    for gap_index in np.flatnonzero(np.diff(boundaries) > 2 * window):
        index = np.searchsorted(candidates, boundaries[gap_index] + window)
        while candidates[index] < boundaries[gap_index + 1]:
            is_boundary[index] = True
            index = np.searchsorted(
                candidates, min(candidates[index] + window, len(data))
            )
    return candidates[is_boundary].astype(np.int32)


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width += step
    return values


def _flag_repeated_chunks(row_indices: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Flag duplicates of an earlier chunk in the same row. A stable sort makes them adjacent, earliest first."""
    order = np.argsort(digests, kind="stable")
    is_repeat = np.zeros(len(digests), bool)
    is_repeat[order[1:]] = (np.diff(digests[order]) == 0) & (
        np.diff(row_indices[order]) == 0
    )
    return is_repeat


def _merge_adjacent_chunks(starts: Column, ends: Column, min_length: int) -> Column:
    """Merge adjacent chunks into spans and drop spans shorter than ``min_length``.

    Span boundaries are the offsets that appear in only one of ``starts`` and ``ends``.
    """
    span_starts = F.sort_array(F.array_except(starts, ends))
    span_ends = F.sort_array(F.array_except(ends, starts))
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_length)


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_spans(found: Column) -> dict[str, Column]:
    spans, self_repeated_spans = (
        F.coalesce(found[name], F.array().cast(_SPANS_TYPE))
        for name in ("spans", "echoes")
    )

    def concat_remaining_text(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", segments)

    return {
        "shared_bytes": F.coalesce(found["shared"], F.lit(0)),
        "removed_bytes": _total_length(spans),
        "removed_spans": spans,
        "self_repeated_bytes": _total_length(self_repeated_spans),
        "self_repeated_spans": self_repeated_spans,
        "text": F.when(
            F.size(spans) > 0, bind(F.col("text").cast("binary"), concat_remaining_text)
        ).otherwise(F.col("text")),
    }
