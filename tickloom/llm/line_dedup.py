"""Incremental, reversible line-level deduplication across documents.

A table stores the exact document count for each line. Sharded cuckoo filters contain only the lines whose count has
reached the threshold, so tasks can rule out almost all other lines locally. The exact counts verify each filter hit
and determine when a line is added to or removed from its filter, which makes cuckoo filter deletion safe.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import corpus
from tickloom.llm.blocks import ddl_to_arrow_schema, map_blocks
from tickloom.llm.cuckoo import CuckooFilter, split_digests
from tickloom.operators.joins import lookup_join, shuffled, with_join_hint
from tickloom.session import materialize

_TABLES = ("holdings", "counts", "filters")
_FILTER_SCHEMA = "shard bigint, n_keys bigint, content binary"
_MIN_SHARDS = 8
# For join size estimates: this many line numbers use as much memory as one narrow row.
_LINES_PER_ROW = 16


@dataclass(frozen=True)
class LineSettings:
    """A line is a duplicate if its key has at least ``min_chars`` code points and is in ``min_docs`` or more documents.

    The key is the line with surrounding ASCII whitespace stripped and ASCII letters lowercased. The other two settings
    affect only memory and speed: as many shards as fit in ``max_broadcast_bytes`` are broadcast, and lines in the
    remaining shards are looked up directly in the exact counts table.
    """

    min_chars: int = 20
    min_docs: int = 3
    keys_per_shard: int = 250_000
    max_broadcast_bytes: int = 64 << 20

    def keys(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """The number and the 128-bit key digest of each line that is long enough."""
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * self.min_chars
                or len(key.decode(errors="replace")) >= self.min_chars
            ):
                yield line_number, hashlib.blake2b(key, digest_size=16).digest()


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index and leave this one valid.

    ``holdings`` lists each document's ``keys``. ``counts`` has each ``key`` with its reference count ``n_docs`` and
    its ``keeper``, the largest ``doc_id`` containing it. ``filters`` has one cuckoo filter per ``shard``. Updates
    write only the affected rows as a delta over the existing ones; :meth:`save` and :meth:`load` compact the deltas.

    Documents are deduplicated by ``doc_id``, keeping the longest text. Rows with a null id are not indexed.
    """

    settings: LineSettings
    n_shards: int
    holdings: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, settings: LineSettings = LineSettings()
    ) -> "LineIndex":
        """Build an index from ``documents``, which may be empty."""
        doc_keys = _extract_line_keys(documents, settings)
        return cls._with_new_filters(
            settings,
            doc_keys,
            materialize(_count_documents_per_key(_explode_line_keys(doc_keys))),
        )

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Add ``documents``. One whose id is already indexed replaces the earlier version, so a repeat is harmless."""
        new_doc_keys = _extract_line_keys(documents, self.settings)
        index = self.delete(new_doc_keys)
        incoming = materialize(
            _count_documents_per_key(_explode_line_keys(new_doc_keys))
        )
        existing = index.counts.join(
            with_join_hint(incoming.select("key")), "key", "left_semi"
        )
        merged = existing.withColumn("n_before", F.col("n_docs")).unionByName(
            incoming.withColumn("n_before", F.lit(0))
        )
        count_updates = merged.groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"),
            F.max("keeper").alias("keeper"),
            F.sum("n_before").alias("n_before"),
        )
        return index._with_changes(
            index.holdings.unionByName(new_doc_keys), materialize(count_updates)
        )

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``, as if they were never inserted. Unknown ids are ignored."""
        deleted_doc_keys = materialize(
            corpus.semi_join_documents(self.holdings, documents)
        )
        if deleted_doc_keys.isEmpty():
            return self
        doc_keys = corpus.anti_join_documents(self.holdings, deleted_doc_keys)
        affected_keys = with_join_hint(
            _explode_line_keys(deleted_doc_keys).select("key").distinct()
        )
        existing = materialize(
            self.counts.join(affected_keys, "key", "left_semi").selectExpr(
                "key", "n_docs AS n_before"
            )
        )
        # A key's keeper document may have been deleted, so recompute from the remaining documents.
        remaining = _count_documents_per_key(
            lookup_join(
                _explode_line_keys(doc_keys), existing, "key", row_counts="n_before"
            )
        )
        count_updates = existing.join(shuffled(remaining), "key", "left").fillna(
            0, ["n_docs"]
        )
        return self._with_changes(doc_keys, materialize(count_updates))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop duplicate lines from ``text``, except in their ``keeper`` document; add ``n_lines`` and ``n_dropped``.

        The index stores no text, so applying an updated index to the original documents restores lines that are no
        longer duplicates. Lines are split on ``\\n``. Null or empty text counts as one empty line and is unchanged, as
        are rows with a null id. Rows are deduplicated by id. Existing ``n_lines`` and ``n_dropped`` are overwritten.
        """
        documents = corpus.deduplicate_by_id(documents)
        duplicate_keys = materialize(
            self.counts.filter(F.col("n_docs") >= self.settings.min_docs)
        )
        duplicate_lines = lookup_join(
            self._suspect_lines(documents), duplicate_keys, "key", row_counts="n_docs"
        )
        lines_to_drop = duplicate_lines.filter(F.col("doc_id") != F.col("keeper"))
        drops_by_doc = materialize(
            lines_to_drop.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
        )
        row_count = (
            drops_by_doc.agg(F.sum(F.ceil(F.size("lines") / _LINES_PER_ROW))).first()[0]
            or 0
        )
        return corpus.join_findings(
            documents, drops_by_doc, row_count, lambda row: _drop_lines(row["lines"])
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial save cannot be loaded."""
        for table in _TABLES:
            getattr(self, table).write.parquet(f"{path}/{table}")
        metadata = [{"n_shards": self.n_shards, **asdict(self.settings)}]
        self.counts.sparkSession.createDataFrame(metadata).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        metadata = spark.read.parquet(f"{path}/settings").first().asDict()
        n_shards = metadata.pop("n_shards")
        return cls(
            LineSettings(**metadata),
            n_shards,
            *[spark.read.parquet(f"{path}/{name}") for name in _TABLES],
        )

    @classmethod
    def _with_new_filters(
        cls, settings: LineSettings, doc_keys: DataFrame, counts: DataFrame
    ) -> "LineIndex":
        duplicate_keys = counts.filter(F.col("n_docs") >= settings.min_docs)
        n_shards = max(
            _MIN_SHARDS, math.ceil(duplicate_keys.count() / settings.keys_per_shard)
        )
        return cls(
            settings,
            n_shards,
            doc_keys,
            counts,
            materialize(_build_filters(duplicate_keys, n_shards)),
        )

    def _with_changes(
        self, doc_keys: DataFrame, count_updates: DataFrame
    ) -> "LineIndex":
        """Merge ``count_updates`` into the counts, and update the filters for keys that crossed ``min_docs``."""
        upserts = count_updates.filter(F.col("n_docs") > 0).drop("n_before")
        counts = self.counts.join(
            with_join_hint(count_updates.select("key")), "key", "left_anti"
        ).unionByName(upserts)
        was_duplicate, is_duplicate = (
            F.col(name) >= self.settings.min_docs for name in ("n_before", "n_docs")
        )
        crossed_threshold = count_updates.filter(was_duplicate != is_duplicate)
        filter_updates = crossed_threshold.select(
            _shard_id(self.n_shards), "key", is_duplicate.alias("enters")
        )
        filters = materialize(_update_filters(self.filters, filter_updates))

        n_keys, n_to_rebuild = filters.agg(
            F.sum("n_keys"), F.count_if(F.col("content").isNull())
        ).first()
        if (n_keys or 0) > 2 * self.n_shards * self.settings.keys_per_shard:
            return self._with_new_filters(self.settings, doc_keys, counts)
        if n_to_rebuild:
            to_rebuild = with_join_hint(
                filters.filter(F.col("content").isNull()).select("shard"), n_to_rebuild
            )
            keys = (
                counts.filter(is_duplicate)
                .select("key", _shard_id(self.n_shards))
                .join(to_rebuild, "shard", "left_semi")
            )
            filters = materialize(
                filters.dropna().unionByName(_build_filters(keys, self.n_shards))
            )
        return replace(self, holdings=doc_keys, counts=counts, filters=filters)

    def _suspect_lines(self, documents: DataFrame) -> DataFrame:
        """Return candidate duplicate lines: those the broadcast filters cannot rule out."""
        settings, n_shards = self.settings, self.n_shards
        max_filter_bytes = self.filters.agg(F.max(F.length("content"))).first()[0] or 1
        n_broadcast_shards = min(
            n_shards, settings.max_broadcast_bytes // max_filter_bytes
        )
        filters = (
            self.filters.filter(F.col("shard") < n_broadcast_shards)
            .select("shard", "content")
            .collect()
        )
        broadcast_filters = documents.sparkSession.sparkContext.broadcast(
            {shard: bytes(content) for shard, content in filters}
        )

        def probe_filters(block: pa.RecordBatch) -> dict:
            lines = [
                (row, *line)
                for row, text in enumerate(block["text"].to_pylist())
                for line in settings.keys(text)
            ]
            keys = split_digests(key for _, _, key in lines)
            shards = keys[:, 0] % n_shards
            is_candidate = shards >= n_broadcast_shards
            for shard, content in broadcast_filters.value.items():
                is_candidate[shards == shard] = CuckooFilter(content).contains(
                    keys[shards == shard]
                )
            rows, line_numbers, digests = (
                [lines[hit][i] for hit in np.flatnonzero(is_candidate)]
                for i in range(3)
            )
            return {
                "doc_id": block["doc_id"].take(pa.array(rows, pa.int32())),
                "line": line_numbers,
                "key": digests,
            }

        texts = documents.select(corpus.doc_id(), corpus.utf8_text()).dropna()
        return map_blocks(texts, probe_filters, "doc_id bigint, line int, key binary")


def _extract_line_keys(documents: DataFrame, settings: LineSettings) -> DataFrame:
    def extract_keys(block: pa.RecordBatch) -> dict:
        keys = [
            sorted({key for _, key in settings.keys(text)})
            for text in block["text"].to_pylist()
        ]
        return {"doc_id": block["doc_id"], "keys": keys}

    texts = (
        corpus.deduplicate_by_id(documents)
        .select(corpus.doc_id(), corpus.utf8_text())
        .dropna()
    )
    return materialize(
        map_blocks(texts, extract_keys, "doc_id bigint, keys array<binary>")
    )


def _explode_line_keys(doc_keys: DataFrame) -> DataFrame:
    return doc_keys.select("doc_id", F.explode("keys").alias("key"))


def _count_documents_per_key(exploded_keys: DataFrame) -> DataFrame:
    return exploded_keys.groupBy("key").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _shard_id(n_shards: int) -> Column:
    return (
        F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("bigint") % n_shards
    ).alias("shard")


def _build_filters(keys: DataFrame, n_shards: int) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(_FILTER_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        content = CuckooFilter.holding(
            split_digests(sorted(shard["key"].to_pylist()))
        ).to_bytes()
        return pa.table(
            [shard["shard"][:1], [len(shard)], [content]], schema=arrow_schema
        )

    return (
        keys.select(_shard_id(n_shards), "key")
        .groupBy("shard")
        .applyInArrow(build_shard, _FILTER_SCHEMA)
    )


def _update_filters(filters: DataFrame, filter_updates: DataFrame) -> DataFrame:
    """Apply each shard's deletions and insertions. ``content`` is set to null if the filter is missing or overflows."""
    arrow_schema = ddl_to_arrow_schema(_FILTER_SCHEMA)

    def update_shard(
        shard_key: tuple[pa.Scalar, ...], existing: pa.Table, changes: pa.Table
    ) -> pa.Table:
        changes = changes.sort_by("key")
        keys = split_digests(changes["key"].to_pylist())
        is_insert = np.array(changes["enters"].to_pylist(), bool)
        n_keys = sum(existing["n_keys"].to_pylist()) + int(
            is_insert.sum() - (~is_insert).sum()
        )
        updated = None
        if len(existing):
            updated = (
                CuckooFilter(existing["content"][0].as_py())
                .deleting(keys[~is_insert])
                .inserting(keys[is_insert])
            )
        return pa.table(
            [[shard_key[0].as_py()], [n_keys], [updated and updated.to_bytes()]],
            schema=arrow_schema,
        )

    return (
        filters.groupBy("shard")
        .cogroup(filter_updates.groupBy("shard"))
        .applyInArrow(update_shard, _FILTER_SCHEMA)
    )


def _drop_lines(drop_indices: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    lines = F.split(corpus.text_or_empty(), "\n")
    return {
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(drop_indices), F.lit(0)).cast("bigint"),
        "text": F.when(drop_indices.isNull(), F.col("text")).otherwise(
            corpus.bind(lines, join_remaining_lines)
        ),
    }
