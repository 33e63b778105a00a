"""Tests for content-defined chunking and passage deduplication."""

import random
from itertools import groupby, pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    add_conflicting_columns,
)
from tests.support import values
from tickloom.llm.queries import deduplicated_passages
from tickloom.llm.substring_dedup import (
    ChunkSettings,
    find_chunk_boundaries,
    remove_repeated_passages,
)


def split_into_chunks(text):
    data = (text or "").encode()
    return [
        data[start:end].decode() for start, end in pairwise(find_chunk_boundaries(data))
    ]


def reference_deduplicate(texts):
    seen, deduplicated = set(), []
    for text in texts:
        runs = [
            (is_duplicate, "".join(run))
            for is_duplicate, run in groupby(split_into_chunks(text), seen.__contains__)
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < ChunkSettings.min_span
        ]
        deduplicated.append(text and "".join(retained_runs))
        seen.update(split_into_chunks(text))
    return deduplicated


def plain_self_repeats(text):
    seen, spans, end = set(), [], 0
    for chunk in split_into_chunks(text):
        start, end = end, end + len(chunk.encode())
        if chunk in seen and spans and spans[-1]["end"] == start:
            spans[-1]["end"] = end
        elif chunk in seen:
            spans.append({"start": start, "end": end})
        seen.add(chunk)
    return [
        span for span in spans if span["end"] - span["start"] >= ChunkSettings.min_span
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, generate_text(2_000, 1), "x" * 64, "ab " * 22],
    ids=lambda text: repr(text)[:12],
)
def test_chunks_cover_text_without_splitting_characters(text):
    assert "".join(split_into_chunks(text)) == (text or "") and all(
        split_into_chunks(text)
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(3_000, 1)
    rng = random.Random(0)
    for position in rng.sample(range(len(text)), 30):
        assert (
            len(
                set(split_into_chunks(text))
                - set(split_into_chunks(f"{text[:position]}new{text[position:]}"))
            )
            <= 5
        )


@pytest.mark.parametrize("period", ["x", "buy ", "ü-", "one two "])
def test_periodic_runs_of_different_lengths_share_chunks(period):
    first, second = (
        f"{generate_text(9, n_repeats)} {period * n_repeats}{generate_text(9, -n_repeats - 1)}"
        for n_repeats in (700, 1_001)
    )
    first_chunks = set(split_into_chunks(first))
    assert (
        sum(
            len(chunk)
            for chunk in split_into_chunks(second)
            if chunk not in first_chunks
        )
        < 300
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_repeated_passages_from_all_but_first_document(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    shared_passage_texts = [
        f"{generate_text(n % 37, n)} {generate_text(51, n % 40 + 500)} {generate_text(30, n + 200)}"
        for n in range(120)
    ]
    short_overlap_texts = [
        f"{generate_text(80, seed)} {generate_text(10, 999)} {generate_text(80, seed + 50)}"
        for seed in range(1_000, 1_020)
    ]
    cjk_text = generate_text(200, 1, "漢字文章語言葉本日月火水木金土").replace(" ", "")
    long_text = generate_text(100_000, 2_000)
    other_texts = [
        cjk_text,
        f"頭{cjk_text}尾",
        long_text,
        long_text.replace(" bab", " CHANGED"),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = [*shared_passage_texts, *short_overlap_texts, *other_texts]
    rows = collect_by_id(
        remove_repeated_passages(add_conflicting_columns(corpus(spark, texts)))
    )

    assert [
        rows[doc_id]["text"] for doc_id in range(len(texts))
    ] == reference_deduplicate(texts)
    assert [doc_id for doc_id in range(144) if rows[doc_id]["removed_bytes"]] == [
        *range(40, 120),
        141,
        143,
    ]
    assert [doc_id for doc_id in range(140) if rows[doc_id]["shared_bytes"]] == list(
        range(120)
    )
    for doc_id, text in enumerate(texts[:144]):
        assert rows[doc_id]["removed_bytes"] == len(text.encode()) - len(
            rows[doc_id]["text"].encode()
        )


def test_removes_repeats_within_documents_when_enabled(spark):
    passage = generate_text(80, 1)
    short_phrase = generate_text(8, 2)
    repeated_passage_text = " ".join(
        f"{generate_text(30, seed)} {passage}" for seed in (3, 4, 5)
    )
    repeated_phrase_text = " ".join(
        f"{generate_text(30, seed)} {short_phrase}" for seed in (6, 7, 8)
    )
    texts = [
        repeated_passage_text,
        repeated_phrase_text,
        f"{generate_text(30, 9)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(
        remove_repeated_passages(
            add_conflicting_columns(corpus(spark, texts)), within_documents=True
        )
    )

    first_occurrence = {}
    for doc_id, text in enumerate(texts):
        chunks = list(enumerate(split_into_chunks(text)))
        duplicate_flags = [
            first_occurrence.setdefault(chunk, (doc_id, position)) != (doc_id, position)
            for position, chunk in chunks
        ]
        runs = groupby(chunks, lambda indexed_chunk: duplicate_flags[indexed_chunk[0]])
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in runs
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < ChunkSettings.min_span
        ]
        assert rows[doc_id]["text"] == (text and "".join(retained_runs))
    assert [len(rows[doc_id]["removed_spans"]) for doc_id in range(3)] == [2, 0, 1]
    assert rows[0]["text"].count(passage) == 1


@pytest.mark.parametrize("broadcast", [True, False])
def test_reports_within_document_and_cross_document_repeats_separately(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    unshared_passage = generate_text(80, 1)
    shared_passage = generate_text(80, 2)
    short_phrase = generate_text(8, 3)
    texts = [
        " ".join(f"{generate_text(30, seed)} {passage}" for seed in seeds)
        for passage, seeds in [
            (unshared_passage, (4, 5, 6)),
            (shared_passage, (7, 8)),
            (shared_passage, (9,)),
            (short_phrase, (10, 11, 12)),
        ]
    ]
    texts += EDGE_CASE_TEXTS
    corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(deduplicated_passages(spark, str(tmp_path)))
    rows = [rows_by_id[doc_id] for doc_id in range(len(texts))]

    assert [len(row["self_repeated_spans"]) for row in rows[:4]] == [2, 1, 0, 0]
    assert [row["doc_id"] for row in rows if row["has_repeats"]] == [1, 2]
    assert [row["text"] for row in rows] == reference_deduplicate(texts)
    for row, spans in zip(rows, map(plain_self_repeats, texts)):
        assert row["self_repeated_spans"] == spans and row["has_self_repeats"] == bool(
            spans
        )
        assert row["self_repeated_bytes"] == sum(
            span["end"] - span["start"] for span in spans
        )


def test_deduplicates_rows_and_preserves_null_id_rows(spark):
    text = generate_text(100, 1)
    deduplicated = remove_repeated_passages(
        corpus(spark, [(1, text), (1, text), (2, text), (None, text)])
    )
    assert values(deduplicated, "doc_id", "text") == [(None, text), (1, text), (2, "")]
    assert collect_by_id(deduplicated)[2]["removed_spans"] == [
        {"start": 0, "end": len(text)}
    ]
    assert remove_repeated_passages(corpus(spark, [])).isEmpty()
