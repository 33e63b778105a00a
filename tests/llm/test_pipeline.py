"""Integration tests for the corpus pipeline. All documents and benchmark items are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import values

ITEM = generate_text(30, 1_000)
FOOTER = "Subscribe to our weekly newsletter"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write 200 clean documents, then 3 low-quality, 3 sharing a footer, 2 near-duplicate and 2 contaminated."""
    dataset_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(40, seed) for seed in range(200)]
    texts += [
        "too short",
        "buy it now and save " * 9,
        generate_text(40, 200).replace(" ", " | "),
    ]
    texts += [f"{generate_text(40, seed)}\n{FOOTER}" for seed in (203, 204, 205)]
    texts += [generate_text(2_000, 206), f"{generate_text(2_000, 206)} more"]
    texts += [
        f"{generate_text(40, 208)} {ITEM}",
        f"{ITEM.replace(ITEM.split()[9], 'edit')} {generate_text(40, 209)}",
    ]
    columns = {"source": ["a", "b"] * 105, "n_chars": [len(text) for text in texts]}
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(203)]
    corpus(spark, texts, **columns).write.parquet(f"{dataset_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{dataset_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{dataset_dir}/benchmark.parquet"
    )
    return str(dataset_dir)


def test_each_stage_removes_only_expected_content(spark, data_dir, tmp_path):
    mix_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    output_paths = [
        corpus_pipeline.find_completed_stage_output(spark, str(tmp_path), name)
        for name in STAGE_NAMES[:-1]
    ]
    outputs = [collect_by_id(spark.read.parquet(path)) for path in output_paths]
    removed_ids = [
        sorted(set(before) - set(after))
        for before, after in zip([range(210), *outputs], outputs)
    ]
    assert removed_ids == [[200, 201, 202], [], [207], [208, 209]]
    assert [doc_id for doc_id, row in outputs[-1].items() if FOOTER in row["text"]] == [
        205
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[-1].values())

    total_words = sum(len(row["text"].split()) for row in outputs[-1].values())
    words_per_source = [
        sum(
            len(text.split())
            for text in values(mix_df.filter(mix_df.source == source), "text")
        )
        for source in "ab"
    ]
    assert words_per_source == pytest.approx(
        [total_words / 3, 2 * total_words / 3], abs=40
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [
        *EDGE_CASE_TEXTS,
        (50, generate_text(40, 1)),
        (50, generate_text(40, 1)),
        (None, generate_text(40, 2)),
    ]
    expected_ids = {
        "quality_rules": {None, 50},
        "line_dedup": {None, *range(12), 50},
        "simhash_near_dedup": {None, 0, *range(4, 12), 50},
        "benchmark_decontamination": {None, *range(12), 50},
        "source_mixing": {*range(4, 12), 50},
    }
    result_df = stage(spark, add_conflicting_columns(corpus(spark, rows)), data_dir)
    assert tuple(result_df.drop("copy_no").columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert set(values(result_df, "doc_id")) == expected_ids[name]
    assert stage(spark, corpus(spark, []), data_dir).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_with_filters(first_filter, second_filter):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_filter)),
            ("second", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, str(tmp_path))

    doc_id = F.col("doc_id")
    failing_filter = F.raise_error("interrupted").cast("boolean")
    with pytest.raises(PySparkException, match="interrupted"):
        run_with_filters(doc_id < 5, failing_filter)
    # Simulate a truncated Parquet file left by an interrupted write.
    (next(tmp_path.glob("second/attempt-*")) / "part-0.parquet").write_bytes(b"PAR1")
    assert values(run_with_filters(failing_filter, doc_id > 2), "doc_id") == [3, 4]
