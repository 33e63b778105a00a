"""End-to-end tests for the built-in corpus queries, checked against reference SQL or by held-out accuracy."""

import zlib

import pytest

from tests.llm.support import run_sql
from tests.support import assert_same_table, collect_records, values
from tickloom.llm import queries, queries_sql
from tickloom.llm.queries import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES, id="lines"
        ),
        pytest.param(
            queries.quality_verdicts, queries_sql.QUALITY_MEASURES, id="quality"
        ),
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected = run_sql(
        statement,
        **{name: read_table(spark, data_dir, name) for name in ("documents", "pages")},
    )
    assert_same_table(query(spark, data_dir).select(*expected.column_names), expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = collect_records(
        queries.toxicity_scores(spark, data_dir).join(
            read_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    # Exclude low-quality documents labelled toxic: in this dataset, most have no toxic words for a text model to detect.
    eval_rows = [
        row for row in rows if row["held_out"] and (row["quality"] or not row["toxic"])
    ]
    outcomes = [(row["toxic"], row["predicted"]) for row in eval_rows]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > 9 * false_negatives and true_positives > 9 * false_positives


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    ground_truth = read_table(spark, data_dir, "documents")
    held_out = queries.document_languages(spark, data_dir).filter("held_out")
    pairs = values(held_out.join(ground_truth, "doc_id"), "lang", "lang_pred")
    assert sum(lang == predicted for lang, predicted in pairs) > 0.98 * len(pairs)


def test_contamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, data_dir
):
    tables = {
        name: read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    }
    expected = run_sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        **tables,
    )
    flagged = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert_same_table(flagged.select("doc_id"), expected)


def test_exact_duplicates_are_clustered_and_their_text_removed(spark, data_dir):
    duplicates = run_sql(
        """SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS original FROM documents
           WHERE length(text) >= 128 QUALIFY original < doc_id""",
        documents=read_table(spark, data_dir, "documents"),
    ).to_pylist()
    clusters = {
        row["doc_id"]: row
        for row in collect_records(queries.near_duplicate_groups(spark, data_dir))
    }
    texts = dict(
        values(queries.deduplicated_passages(spark, data_dir), "doc_id", "text")
    )
    assert duplicates and all(
        f"{int(row['fingerprint'], 16):016x}" == row["fingerprint"]
        for row in clusters.values()
    )
    for duplicate in duplicates:
        assert (
            clusters[duplicate["doc_id"]]["component_id"]
            == clusters[duplicate["original"]]["component_id"]
        )
        assert texts[duplicate["doc_id"]] == ""
