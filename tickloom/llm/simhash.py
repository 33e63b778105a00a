"""Near-duplicate clustering of SimHash fingerprints, with an exact search based on the pigeonhole principle.

Fingerprints within Hamming distance d, split into b blocks, match on at least b - d blocks (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", WWW 2007). The distinct fingerprints are therefore self-joined
on every combination of b - d blocks, and the distance is verified only for candidate pairs that share a bucket.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import map_blocks
from tickloom.llm.components import find_connected_components
from tickloom.llm.corpus import (
    bind,
    doc_id,
    deduplicate_by_id,
    utf8_text,
    anti_join_documents,
)
from tickloom.operators.joins import lookup_join, with_join_hint
from tickloom.session import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash clustering.

    Fingerprints are built from shingles of ``shingle_words`` words and match within Hamming distance ``max_distance``.

    The other settings affect only performance. Six ``blocks`` give 20 keys of about 32 bits, which keeps random
    collisions rare up to billions of documents. Buckets with more than ``max_bucket`` fingerprints are split further.
    """

    shingle_words: int = 3
    max_distance: int = 3
    blocks: int = 6
    max_bucket: int = 2_048

    def __post_init__(self):
        if not 0 <= self.max_distance < self.blocks <= _FINGERPRINT_BITS:
            raise ValueError(
                "There must be more blocks than differing bits, and at most 64."
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "Buckets of up to 2 ** max_distance fingerprints cannot always be split."
            )


def cluster_by_simhash(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    Null texts and texts with no words have fingerprint 0 and are clustered normally. A bit set in exactly half of the
    shingle hashes is 0. Every input row produces an output row; a row with a null id gets its cluster's id, or null if
    the cluster has no ids. Other columns are ignored. Texts are read once and never shuffled.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            _compute_fingerprint(text, settings.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}

    texts = documents.select(doc_id(), utf8_text())
    hashed_docs = materialize(
        map_blocks(texts, fingerprint_batch, "doc_id bigint, fingerprint bigint")
    )
    nodes = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes)
    roots = find_connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), settings)
    ).toDF("fingerprint", "root")

    node_roots = nodes.join(with_join_hint(roots), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    component_lookup = lookup_join(
        node_roots, materialize(components), "root", row_counts="members"
    )
    component_lookup = materialize(
        component_lookup.select("fingerprint", "component_id", "copies")
    )
    clustered_docs = lookup_join(
        hashed_docs, component_lookup, "fingerprint", row_counts="copies"
    )
    return clustered_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Rows are first deduplicated by id. Rows with a null id are kept.
    """
    documents = deduplicate_by_id(documents)
    duplicates = cluster_by_simhash(documents, settings).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return anti_join_documents(documents, materialize(duplicates.select("doc_id")))


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return a reduced edge list over distinct fingerprints, with the same connected components as all matching pairs.

    Matching fingerprints in an oversized bucket also share one of d + 1 blocks of the bits that still vary within it.
    Such buckets are split on those blocks until they are small enough, so no pair is missed.
    """
    block_masks = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, settings.blocks))
        for start in range(settings.blocks)
    ]
    block_combinations = combinations(
        block_masks, settings.blocks - settings.max_distance
    )
    masks = (
        np.array([sum(combination) for combination in block_combinations], np.uint64)
        .view(np.int64)
        .tolist()
    )
    entries = _assign_buckets(fingerprints.withColumn("bucket", F.lit(0)), F.lit(masks))

    candidate_dfs = []
    is_oversized = F.col("size") > settings.max_bucket
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        bucket_stats = materialize(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter("size > 1")
        )
        members = lookup_join(entries, bucket_stats, "bucket", row_counts="size")
        candidate_dfs.append(
            members.filter(~is_oversized).select("bucket", "fingerprint")
        )
        if not bucket_stats.filter(is_oversized).count():
            break
        split_masks = _split_bits_into_masks(
            F.col("varying"), settings.max_distance + 1
        )
        entries = materialize(
            _assign_buckets(members.filter(is_oversized), split_masks)
        )

    buckets = reduce(lambda left, right: left.union(right), candidate_dfs).groupBy(
        "bucket"
    )
    return map_blocks(
        buckets.agg(F.collect_list("fingerprint").alias("members")).select("members"),
        lambda batch: _verify_candidate_edges(batch["members"], settings.max_distance),
        "fingerprint bigint, linked_to bigint",
        by="members",
        size=_FINGERPRINT_BATCH_SIZE,
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return fingerprints.withColumn("mask", F.explode(masks)).select(
        "fingerprint", bucket.alias("bucket")
    )


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` masks."""
    all_bits = F.lit((np.int64(1) << np.arange(_FINGERPRINT_BITS)).tolist())

    def build_mask(set_bits: Column, mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    set_bits = F.filter(all_bits, lambda bit: bits.bitwiseAND(bit) != 0)
    return bind(
        set_bits,
        lambda bound_bits: F.array(
            *[build_mask(bound_bits, i) for i in range(n_masks)]
        ),
    )


def _verify_candidate_edges(buckets: pa.ListArray, max_distance: int) -> dict:
    """Check Hamming distances within each bucket and link each fingerprint to the smallest one in its component."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    fingerprints, nodes = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(fingerprints))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        roots = _merge(roots, nodes[matches], nodes[matches + offset])
    is_non_root = roots != np.arange(len(fingerprints))
    return {
        "fingerprint": fingerprints[is_non_root],
        "linked_to": fingerprints[roots[is_non_root]],
    }


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
