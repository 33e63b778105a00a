"""Tests comparing contamination detection with brute-force pairwise alignment. Benchmark items are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import values
from tickloom.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_copies,
    longest_common_subsequence,
    smith_waterman,
)

ITEM_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [generate_text(30, -seed) for seed in range(1_000, 1_004)]


def reference_alignment(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def apply_random_edits(item, seed):
    rng, words = random.Random(seed), item.split()
    for _ in range(seed % 12):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 2)
    return " ".join(words)


def reference_benchmark_copies(items, texts):
    """Find matches by aligning all pairs. Assumes items are long enough for the 13-word score threshold to apply."""
    return [
        (doc_id, item_id, score / (2 * len(item.split())))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment(item.split(), text.split())) >= 26
    ]


def collect_benchmark_copies(spark, items, texts):
    matches_df = find_benchmark_copies(
        corpus(spark, texts), table(spark, ITEM_SCHEMA, enumerate(items))
    )
    return values(matches_df, "doc_id", "item_id", "similarity")


def variant(item, edit_positions, seed):
    """Return synthetic text containing ``item`` with the words at ``edit_positions`` replaced by unique tokens."""
    words = [
        f"edit{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(item.split())
    ]
    return (
        f"{generate_text(5, seed)} {' '.join(words)} {generate_text(5, seed + 5_000)}"
    )


def test_vectorised_alignment_matches_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item = rng.integers(4, size=rng.integers(1, 15))
        passage = rng.integers(4, size=rng.integers(25))
        score, item_end, passage_end = smith_waterman(item, passage)
        assert (
            score
            == reference_alignment(item, passage)
            == reference_alignment(item[:item_end], passage[:passage_end])
        )


def test_lcs_matches_reference_and_bounds_alignment_score():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item = rng.integers(6, size=rng.integers(1, 80))
        passage = rng.integers(6, size=rng.integers(60))
        row = [0] * (len(passage) + 1)
        for word in item:
            prev_row, row = row, [0]
            for i, passage_word in enumerate(passage):
                row.append(
                    prev_row[i] + 1
                    if word == passage_word
                    else max(prev_row[i + 1], row[-1])
                )
        assert (
            longest_common_subsequence(item, passage)
            == row[-1]
            >= reference_alignment(item, passage) / 2
        )


@pytest.mark.parametrize("broadcast", [True, False])
def test_detected_copies_match_brute_force_alignment(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    texts = [
        f"{generate_text(seed, seed)} {apply_random_edits(BENCHMARK_ITEMS[seed % 4], seed)} {generate_text(60 - seed, seed + 99)}"
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(20, count)} {' '.join(BENCHMARK_ITEMS[0].split()[:count])}"
        for count in (3, 12, 13)
    ]
    texts += [
        f"{BENCHMARK_ITEMS[1]} {generate_text(200, 1)} {BENCHMARK_ITEMS[2]} {apply_random_edits(BENCHMARK_ITEMS[1], 5)}",
        " ".join(reversed(BENCHMARK_ITEMS[3].split())),
    ]
    scores = [
        (doc_id, item_id, reference_alignment(item.split(), text.split()) / 60)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    matches_df = find_benchmark_copies(
        corpus(spark, texts), table(spark, ITEM_SCHEMA, enumerate(BENCHMARK_ITEMS))
    )
    assert values(matches_df, "doc_id", "item_id", "similarity") == [
        score for score in scores if score[2] >= 13 / 30
    ]


def test_drops_frequent_copies_but_keeps_common_phrases(spark):
    item = f"which of the following is true {generate_text(24, 1_000)}"
    edited_item = " ".join(
        "edit" if i % 5 == 4 else word for i, word in enumerate(item.split())
    )
    passages = [item, edited_item, "which of the following is true"]
    texts = [
        f"{generate_text(10, seed)} {passages[seed % 3]} {generate_text(10, seed + 500)}"
        for seed in range(300)
    ]
    decontaminated_df = drop_contaminated(
        corpus(spark, texts), table(spark, ITEM_SCHEMA, [(1, item)])
    )
    assert values(decontaminated_df, "doc_id") == list(range(2, 300, 3))


@pytest.mark.parametrize("count", [10, 11, 1_000])
def test_detects_distinct_edited_copies_regardless_of_count(spark, count):
    item = generate_text(36, 9_000)
    texts = [variant(item, range(3, 36, 4), seed) for seed in range(count)]
    expected = reference_benchmark_copies([item], texts)
    assert (
        len(expected) == count
        and collect_benchmark_copies(spark, [item], texts) == expected
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_copy_from_single_frequent_seed_ngram(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    item = f"one of the {generate_text(33, 9_000)}"
    texts = [
        variant(item, range(3, 36, 3 if seed < 2 else 1), seed) for seed in range(40)
    ]
    expected = reference_benchmark_copies([item], texts)
    assert (
        len(expected) == 2
        and collect_benchmark_copies(spark, [item], texts) == expected
    )


def test_fully_aligns_copy_extending_far_from_single_seed_ngram(spark):
    item = generate_text(43, 9_000)
    words = item.split()
    bigrams = [" ".join(words[i : i + 2]) for i in range(42)]
    segments_per_doc = [
        [" ".join(words[:3]), *bigrams[3::2]],
        [*bigrams[:40:2], " ".join(words[40:])],
    ]
    texts = [
        f"{generate_text(90, 1)} {' edit edit edit '.join(segments)} {generate_text(90, 2)}"
        for segments in segments_per_doc
    ]
    expected = reference_benchmark_copies([item], texts)
    assert (
        len(expected) == 2
        and collect_benchmark_copies(spark, [item], texts) == expected
    )


def test_report_handles_edge_case_documents_and_benchmark_items(spark):
    reformatted_item = "“" + BENCHMARK_ITEMS[0].upper().replace(" ", ",\n") + "”"
    long_text = f"😀 {generate_text(100_000, 1)} {reformatted_item} end"
    rows = [
        *EDGE_CASE_TEXTS,
        (50, long_text),
        (51, BENCHMARK_ITEMS[1]),
        (51, BENCHMARK_ITEMS[1]),
    ]
    rows += [(52, "Just four short words!"), (None, BENCHMARK_ITEMS[0])]
    items = [
        (7, BENCHMARK_ITEMS[0]),
        (7, BENCHMARK_ITEMS[0]),
        (9, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (1, "just four short words"),
    ]
    benchmark_df = add_conflicting_columns(
        table(spark, ITEM_SCHEMA, [*items, (2, None), (3, ""), (4, "two words")])
    )
    docs_df = add_conflicting_columns(corpus(spark, rows))
    report_df = contamination_report(docs_df, benchmark_df)

    assert report_df.count() == len(rows)
    flagged = values(
        report_df.filter("contaminated"), "doc_id", "n_items", "item_id", "similarity"
    )
    assert flagged == [(50, 2, 7, 1), (51, 1, None, 1), (51, 1, None, 1), (52, 1, 1, 1)]
    match_row = collect_by_id(report_df)[50]
    assert long_text[match_row["start"] : match_row["end"]] == reformatted_item[1:-1]
    assert (
        contamination_report(docs_df, benchmark_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )
    assert contamination_report(corpus(spark, []), benchmark_df).isEmpty()
