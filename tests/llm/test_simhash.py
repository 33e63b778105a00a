"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import values
from tickloom.llm.components import find_connected_components
from tickloom.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_by_simhash,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def is_within_hamming_distance(left, right, max_distance=3):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize("broadcast", [True, False])
def test_clusters_match_brute_force_reference(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    words = generate_text(700, 1).split()
    overlapping_texts = [
        " ".join(words[start : start + 600])
        for start in random.Random(0).sample(range(60), 60)
    ]
    texts = [
        *overlapping_texts,
        *EDGE_CASE_TEXTS,
        overlapping_texts[3].upper(),
        "two words",
        generate_text(40_000, 2),
        "a b c d",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    components = reference_connected_components(range(len(texts)), edges)
    assert any(
        not is_within_hamming_distance(fingerprints[doc_id], fingerprints[root])
        for doc_id, root in components.items()
    )

    clusters = cluster_by_simhash(add_conflicting_columns(corpus(spark, texts)))
    assert values(clusters, *clusters.columns) == [
        (doc_id, fingerprints[doc_id], root) for doc_id, root in components.items()
    ]


@pytest.mark.parametrize(
    "settings", [SimHashSettings(max_bucket=24), SimHashSettings(3, 2, 3, 24)]
)
def test_splitting_oversized_buckets_preserves_connectivity(spark, settings):
    rng = random.Random(1)
    centres = [rng.getrandbits(64)] * 300 + [
        rng.getrandbits(64) for _ in range(100)
    ] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in centres
    ]
    fingerprints = {
        to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)
    }
    actual_edges = find_near_duplicate_edges(
        table(spark, "fingerprint bigint", zip(fingerprints)), settings
    )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, settings.max_distance)
    ]
    assert reference_connected_components(
        fingerprints, values(actual_edges, *actual_edges.columns)
    ) == reference_connected_components(fingerprints, expected_edges)


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = find_connected_components(table(spark, "a bigint, b bigint", edges))
    assert values(result, "node", "root") == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(50, 1)
    other_text = generate_text(50, 2)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (None, text),
        (None, "alone"),
        (4, other_text),
        (5, None),
        (6, ""),
    ]
    documents = add_conflicting_columns(corpus(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns and values(
        deduplicated, "doc_id"
    ) == [None, None, 3, 4, 5]
    assert values(cluster_by_simhash(documents), "component_id") == [
        None,
        3,
        3,
        3,
        3,
        4,
        5,
        5,
    ]
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
