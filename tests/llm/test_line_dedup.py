"""Tests for the cuckoo filter and the line deduplication index, including inserts and deletes."""

import random

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    run_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_table, collect_records, values
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.cuckoo import CuckooFilter, split_digests
from tickloom.llm.line_dedup import LineIndex, LineSettings
from tickloom.llm.queries_sql import DEDUPLICATED_LINES

FOOTER = "All rights reserved, É"


def pages(ids, line_pool_size=150):
    rng = random.Random(min(ids))
    return [
        (
            doc_id,
            "\n".join(
                generate_text(6, rng.randrange(line_pool_size)) for _ in range(8)
            ),
        )
        for doc_id in ids
    ]


def assert_deduplicates(index, docs_df):
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    deduplicated_df = index.deduplicate(add_conflicting_columns(docs_df)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )
    assert_same_table(deduplicated_df, run_sql(DEDUPLICATED_LINES, documents=docs_df))


def test_cuckoo_filter_deletes_only_specified_keys():
    rng = random.Random(0)
    keys = split_digests(rng.randbytes(16) for _ in range(30_000))
    full_filter = CuckooFilter.holding(keys[:11_000]).inserting(keys[11_000:15_000])
    assert (
        full_filter.contains(keys[:15_000]).all()
        and full_filter.contains(keys[15_000:]).sum() < 10
    )
    assert full_filter.inserting(keys[15_000:17_000]) is None
    pruned_filter = CuckooFilter(full_filter.deleting(keys[:9_000]).to_bytes())
    assert (
        pruned_filter.contains(keys[9_000:15_000]).all()
        and pruned_filter.contains(keys[:9_000]).sum() < 10
    )


def test_deduplicates_edge_case_texts_by_line_key(spark):
    footer_variants = [
        f"first\n{FOOTER}\n",
        f" \t{FOOTER.upper()}\r\n{FOOTER}",
        f"{FOOTER}\n\n{FOOTER}",
        FOOTER.lower(),
    ]
    boundary_length_texts = ["\n".join(["é" * 19, "😀" * 20, " " * 30])] * 3
    low_frequency_texts = [f"{generate_text(9, 1)}\n{generate_text(9, 1)}"] * 2
    long_texts = [
        "\n".join(generate_text(5, seed) for seed in range(start, 9_000))
        for start in (0, 10, 4_000)
    ]
    docs_df = corpus(
        spark,
        [
            *EDGE_CASE_TEXTS * 3,
            *footer_variants,
            *boundary_length_texts,
            *low_frequency_texts,
            *long_texts,
        ],
    )
    assert_deduplicates(LineIndex.build(docs_df), docs_df)


def test_deduplicates_rows_by_id_and_preserves_null_ids(spark):
    other_line = "Another line that is long enough"
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (2, f"{FOOTER}\n{other_line}"),
        (2, "x"),
        (None, FOOTER),
        (None, other_line),
        (5, None),
    ]
    docs_df = add_conflicting_columns(
        corpus(spark, [*rows, (3, other_line), (4, other_line)])
    )
    deduplicated_df = LineIndex.build(docs_df).deduplicate(docs_df)
    expected = [
        (None, FOOTER),
        (None, other_line),
        (1, FOOTER),
        (2, FOOTER),
        (3, ""),
        (4, other_line),
        (5, None),
    ]
    assert values(deduplicated_df, "doc_id", "text") == expected
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]


def test_deleting_documents_restores_lines_and_reassigns_canonical_document(spark):
    docs_df = corpus(spark, [FOOTER] * 4)
    four_doc_index = LineIndex.build(docs_df)
    three_doc_index = four_doc_index.delete(docs_df.filter("doc_id = 3"))
    two_doc_index = three_doc_index.delete(
        corpus(spark, [(2, None), (99, None), (None, None)])
    )
    for index, n_docs, expected_ids in [
        (four_doc_index, 4, [3]),
        (three_doc_index, 3, [2]),
        (two_doc_index, 2, [0, 1]),
    ]:
        deduplicated_df = index.deduplicate(docs_df.filter(F.col("doc_id") < n_docs))
        assert values(deduplicated_df.filter("text != ''"), "doc_id") == expected_ids
    assert not any(
        any(shard["content"]) for shard in collect_records(two_doc_index.filters)
    )


def test_updated_and_reloaded_index_matches_full_rebuild(spark, tmp_path):
    index = LineIndex.build(corpus(spark, []))
    assert index.deduplicate(corpus(spark, [])).isEmpty()
    first_batch = pages(range(30))
    second_batch = pages(range(20, 90))
    index = (
        index.insert(corpus(spark, first_batch))
        .insert(corpus(spark, second_batch))
        .delete(corpus(spark, second_batch[-10:]))
    )
    index.save(f"{tmp_path}/index")
    index = LineIndex.load(spark, f"{tmp_path}/index")
    remaining_df = corpus(spark, first_batch[:20] + second_batch[:-10])

    assert_same_table(index.counts, LineIndex.build(remaining_df).counts)
    assert_deduplicates(index, remaining_df)
    assert (
        sum(values(index.filters, "n_keys"))
        == index.counts.filter("n_docs >= 3").count()
    )


def test_shards_scale_with_key_count_and_work_without_broadcast(spark, no_broadcasts):
    settings = LineSettings(keys_per_shard=4, max_broadcast_bytes=200)
    first_batch, second_batch = (
        [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in pages(ids)]
        for ids in (range(5), range(5, 90))
    )
    index = LineIndex.build(corpus(spark, first_batch), settings).insert(
        corpus(spark, second_batch)
    )
    assert index.n_shards > 16
    assert_deduplicates(index, corpus(spark, first_batch + second_batch))
