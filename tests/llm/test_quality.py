"""Tests for quality metrics, the exact binomial bound, and cutoff calibration."""

import math

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    run_sql,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_table, values
from tickloom.llm.quality import (
    QualityCutoffs,
    Rule,
    allowed_failures,
    calibrate_cutoffs,
    evaluate_quality,
)
from tickloom.llm.queries_sql import QUALITY_MEASURES

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text_with_symbols(count, seed):
    """Generate 20 synthetic words followed by ``count`` symbol characters."""
    return generate_text(20, seed) + "#" * count


@pytest.fixture(scope="module")
def no_cutoffs(spark):
    return calibrate_cutoffs(
        corpus(spark, []), table(spark, LABEL_SCHEMA, []), ["lang"]
    )


def test_metrics_match_sql_for_edge_case_and_repetitive_texts(spark, no_cutoffs):
    repetitive_texts = [
        generate_text(n_words, n_words, ["a", "b"][: 1 + n_words % 2])
        for n_words in range(4, 60)
    ]
    boundary_texts = [
        f"a b c d e {generate_text(n_words, 1)} a b c d e" for n_words in (39, 40)
    ]
    multiline_texts = [
        "x y\nx y\n\n\n \n \nX y\nx y \nx y",
        f"{generate_text(60_000, 2)}\n<a> | $5 & 7% *#",
    ]
    documents = corpus(
        spark, [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts, *multiline_texts]
    )
    expected = run_sql(QUALITY_MEASURES, documents=documents)
    result = evaluate_quality(add_conflicting_columns(documents), no_cutoffs)
    assert_same_table(result.select(*expected.column_names), expected)
    assert result.where(F.col("kept") == F.col("base_failed")).isEmpty()


def test_evaluates_every_row_and_preserves_other_columns(
    spark, no_cutoffs, no_broadcasts
):
    documents = add_conflicting_columns(
        corpus(
            spark,
            [
                (1, generate_text(20, 1)),
                (1, generate_text(20, 1)),
                (None, generate_text(20, 2)),
                (2, None),
            ],
        )
    )
    result = evaluate_quality(documents, no_cutoffs)
    assert values(result, "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert result.select("stratum", "`a.b`").first() == ({"stratum": 1}, {"a.b": 1})
    assert evaluate_quality(corpus(spark, []), no_cutoffs).isEmpty()


def test_allowed_failures_matches_exact_binomial_test(spark):
    def reference_allowed_failures(n_trials):
        """Use exact integer arithmetic: count the outcomes with at most k failures, at a failure rate of 1/20."""
        tail, k = 0, 0
        while (
            100 * (tail := tail + math.comb(n_trials, k) * 19 ** (n_trials - k))
            <= 20**n_trials
        ):
            k += 1
        return k - 1

    sizes = [0, 1, 89, 90, 129, 130, 1_000, 16_000]
    trials = table(spark, "n bigint", [(size,) for size in sizes])
    assert values(trials, "n", allowed_failures(F.col("n"), 0.05, 0.01)) == [
        (size, reference_allowed_failures(size)) for size in sizes
    ]


def test_selects_best_certified_cutoff_per_stratum(spark, no_broadcasts):
    # Symbol counts for (good, bad) documents. In "code", a cutoff that rejects most bad documents would also reject
    # 10% of the good ones. "tiny" is perfectly separable, but its holdout is too small to certify a cutoff.
    strata = {
        None: ([0] * 120, [3] * 30),
        "code": ([0] * 108 + [7] * 12, [7] * 50 + [30] * 5),
        "tiny": ([0] * 60, [30] * 10),
    }
    rows = [
        (lang, label, count)
        for lang, counts in strata.items()
        for label in (1, 0)
        for count in counts[1 - label]
    ]
    texts = [
        generate_text_with_symbols(count, doc_id)
        for doc_id, (_, _, count) in enumerate(rows)
    ]
    documents = add_conflicting_columns(
        corpus(spark, texts, lang=[lang for lang, _, _ in rows])
    )
    labels = [(doc_id, label) for doc_id, (_, label, _) in enumerate(rows)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    rules = [Rule("symbols", "n_symbols / n_words", (0.05, 0.1, 0.2, 0.5))]
    cutoffs = calibrate_cutoffs(
        documents.union(documents), table(spark, LABEL_SCHEMA, labels), ["lang"], rules
    )

    assert values(
        cutoffs.table,
        "stratum",
        F.col("cutoffs")[0],
        "n_good",
        "good_rejected",
        "bad_rejected",
    ) == [
        ('{"lang":"code"}', 0.5, 120, 0, 5),
        ('{"lang":"tiny"}', None, 60, 0, 0),
        ("{}", 0.1, 120, 0, 30),
    ]
    cases = [
        (None, 2),
        (None, 3),
        ("code", 10),
        ("code", 11),
        ("tiny", 99),
        ("unseen", 99),
    ]
    new_documents = corpus(
        spark,
        [generate_text_with_symbols(count, 0) for _, count in cases],
        lang=[lang for lang, _ in cases],
    )
    rows_by_id = collect_by_id(evaluate_quality(new_documents, cutoffs))
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(6)] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert rows_by_id[1]["failed_rules"] == ["symbols"]


def test_calibrates_rules_jointly_and_disables_redundant_rules(spark):
    good_texts = [generate_text(20, seed) for seed in range(200)]
    noisy_texts = [generate_text_with_symbols(30, seed) for seed in range(10)]
    boilerplate_texts = [generate_text(20, seed) + "\nmenu" * 4 for seed in range(10)]
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 200)) for doc_id in range(220)]
    )
    documents = corpus(spark, good_texts + noisy_texts + boilerplate_texts)
    cutoffs = calibrate_cutoffs(documents, labels)
    assert values(cutoffs.table, "cutoffs") == [[1.0, 0.5, None, None]]
    accepted = evaluate_quality(documents, cutoffs).where("kept")
    assert values(accepted, "doc_id") == list(range(200))
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def test_loaded_cutoffs_apply_saved_rules_to_new_documents(spark, tmp_path):
    rules = (Rule("marks", "n_symbols", (1.0, 3.0)),)
    stratum_cutoffs = table(
        spark, "stratum string, cutoffs array<double>", [('{"lang":"en"}', [3.0])]
    )
    QualityCutoffs(("lang",), rules, stratum_cutoffs).save(str(tmp_path))
    loaded = QualityCutoffs.load(spark, str(tmp_path))
    new_documents = corpus(
        spark,
        [generate_text_with_symbols(count, 1) for count in (3, 4, 4)],
        lang=["en", "en", "de"],
    )
    assert (loaded.strata, loaded.rules) == (("lang",), rules)
    assert values(evaluate_quality(new_documents, loaded), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
    ]
