"""Tests for per-source target allocation and Pareto sampling."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    add_conflicting_columns,
)
from tests.support import collect_records, values
from tickloom.llm.corpus import uniform
from tickloom.llm.mixing import apply_mix_plan, plan_mix


def reference_targets(sizes, weights, budget):
    targets, pending_sources = {}, set(sizes)
    while pending_sources:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in pending_sources
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in pending_sources
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in pending_sources
        }
        pending_sources -= set(targets)
    return targets


def test_skewed_corpus_meets_targets_by_sampling_lowest_pareto_ranks(
    spark, many_slices, no_broadcasts
):
    rng = random.Random(0)
    weights = {"": 1, "B": 2, "a": 3, "hot": 1, "￮": 2, "😀": 3, None: 1}
    sources = rng.choices(list(weights), [9, 1, 9, 60, 6, 3, 12], k=3_000)
    sizes = [int(rng.lognormvariate(3, 1.2)) for _ in sources]
    docs_df = corpus(spark, ["word " * size for size in sizes], source=sources)
    rows = collect_by_id(
        plan_mix(docs_df, (1, 2, 3)).withColumn("chance", uniform("doc_id", F.lit(42)))
    )

    source_sizes = Counter()
    sampled_sizes = Counter()
    strata = defaultdict(list)
    for doc_id, row in rows.items():
        source_sizes[sources[doc_id]] += sizes[doc_id]
        sampled_sizes[sources[doc_id]] += row["taken"]
        strata[row["source"], math.ceil(4 * math.log2(row["size"] + 1))].append(row)
        assert (
            row["size"] == sizes[doc_id]
            and row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        )
    targets = reference_targets(source_sizes, weights, sum(sizes))
    assert {row["source"]: row["source_size"] for row in rows.values()} == source_sizes
    assert {row["source"]: row["target"] for row in rows.values()} == pytest.approx(
        targets
    )
    assert (
        sampled_sizes == pytest.approx(targets, rel=0.01)
        and targets["B"] == 3 * source_sizes["B"]
    )

    def compute_pareto_rank(row):
        return (
            row["chance"]
            / (1 - row["chance"])
            * (1 - row["inclusion"])
            / row["inclusion"]
        )

    for stratum in (stratum for stratum in strata.values() if stratum[0]["inclusion"]):
        base_copies = math.floor(stratum[0]["target"] / stratum[0]["source_size"])
        extra_copies = [
            row["copies"] - base_copies
            for row in sorted(stratum, key=compute_pareto_rank)
        ]
        assert set(extra_copies) <= {0, 1} and extra_copies == sorted(
            extra_copies, reverse=True
        )
    rerun_df = plan_mix(docs_df.repartition(7), (1, 2, 3))
    assert values(rerun_df, "doc_id", "taken") == sorted(
        (doc_id, row["taken"]) for doc_id, row in rows.items()
    )


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs_df = corpus(
        spark, ["a b c d"] * 6_010, source=["web"] * 6_000 + ["unlisted"] * 10
    )
    priority = F.lit([1.0, 3.0, None])[F.col("doc_id") % 3]
    plan = collect_records(
        plan_mix(docs_df, {"web": 1}, budget_share=2_000 / 6_010, priority=priority)
    )
    sample_counts = Counter(row["doc_id"] % 3 for row in plan if row["copies"])
    assert sample_counts.total() == 2_000 and not any(
        row["target"] for row in plan if row["source"] == "unlisted"
    )
    assert [sample_counts[0], sample_counts[1], sample_counts[2]] == pytest.approx(
        [500, 1_500, 0], abs=45
    )


def test_caps_inclusion_probability_for_outliers_and_preserves_other_ratios(
    spark, many_slices
):
    priority = F.when(F.col("doc_id") < 10, 1e9).otherwise(
        1 + 2 * (F.col("doc_id") % 2)
    )
    plan = collect_by_id(
        plan_mix(
            corpus(spark, ["a b c d"] * 4_010),
            [1],
            budget_share=2_410 / 4_010,
            priority=priority,
        )
    )
    assert [plan[doc_id]["inclusion"] for doc_id in range(4_010)] == pytest.approx(
        [1] * 10 + [0.3, 0.9] * 2_000
    )
    sample_counts = Counter(
        round(row["inclusion"], 1) for row in plan.values() if row["copies"]
    )
    assert sample_counts.total() == 2_410 and sample_counts[1] == 10
    assert [sample_counts[0.3], sample_counts[0.9]] == pytest.approx(
        [600, 1_800], abs=35
    )


def test_edge_case_rows_have_expected_sizes_and_copy_counts(spark):
    docs_df = add_conflicting_columns(
        corpus(
            spark,
            [*EDGE_CASE_TEXTS, (50, "a b"), (50, "a b c"), (50, "a b c"), (None, "a")],
        )
    )
    plan_df = plan_mix(docs_df, {None: 1}, budget_share=5)
    sizes = dict(values(plan_df, "doc_id", "size"))
    assert sizes == {
        **dict(enumerate([0, 0, 0, 0, 1, 2, 4, 9, 1, 60, 1, 5_000])),
        50: 3,
    }
    mix_df = apply_mix_plan(docs_df, plan_df)
    assert values(mix_df, "doc_id", "copy_no") == list(
        product(filter(sizes.get, sizes), (1, 2, 3))
    )
    assert mix_df.columns == docs_df.columns


def test_samples_nothing_from_blank_texts_or_empty_corpus(spark):
    assert (
        values(
            plan_mix(corpus(spark, [None, ""], source=["a", "b"]), [1]),
            "target",
            "taken",
        )
        == [(0, 0)] * 2
    )
    assert plan_mix(corpus(spark, []), [1]).isEmpty()
