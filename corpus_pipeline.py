"""Five-stage pipeline that turns raw documents into a training data mix.

Every stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the dataset directory
containing ``labels`` and ``benchmark``. Stages select only ``DOCUMENT_COLUMNS``, so extra columns are dropped
regardless of name. All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.line_dedup import LineIndex
from tickloom.llm.mixing import apply_mix_plan, plan_mix
from tickloom.llm.quality import calibrate_cutoffs, evaluate_quality
from tickloom.llm.queries import QUALITY_STRATA, SOURCE_WEIGHTS, read_table
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import new_workspace_path
from tickloom.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or calibrated cutoffs, including null and empty texts.

    Rows are evaluated independently, including duplicates and rows with a null ID.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    cutoffs = calibrate_cutoffs(
        docs, read_table(spark, sf_dir, "labels"), QUALITY_STRATA
    )
    return evaluate_quality(docs, cutoffs).filter("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated line only in the highest-ID document containing it, and update ``n_chars``.

    Documents are retained even if all their lines are removed. Rows are deduplicated by ID. Rows with a null text or
    null ID pass through unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    deduplicated_df = LineIndex.build(docs).deduplicate(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each SimHash group. Null texts and texts with no words form a single group.

    Rows are deduplicated by ID. Rows with a null ID are retained.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Rows are deduplicated by ID. Null and empty texts and rows with a null ID are retained.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled copy of a document, numbered by ``copy_no``.

    A null source is treated as a separate source. Rows are deduplicated by ID. Texts with no words are never sampled,
    nor are rows with a null ID, because earlier stages could not compare them with other rows.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix_plan(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_copies),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is checkpointed as Parquet under ``<workspace>/<stage>`` and read back for the next stage. The
    workspace defaults to a new directory under ``spark.checkpoint.dir``. Passing the workspace of an interrupted run
    resumes after its last completed stage, so use a new workspace whenever the inputs change.
    """
    workspace = workspace or new_workspace_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not find_completed_stage_output(spark, workspace, name):
            files.ManagedDirectory(spark, f"{workspace}/{name}/attempt").write(
                stage(spark, docs, sf_dir)
            )
        docs = spark.read.parquet(find_completed_stage_output(spark, workspace, name))
    return docs


def find_completed_stage_output(
    spark: SparkSession, workspace: str, stage: str
) -> str | None:
    """Return a stage's completed output path, or None. Partial output from interrupted attempts is ignored."""
    markers = files.glob_paths(spark, workspace, f"{stage}/attempt-*/_SUCCESS")
    return f"{workspace}/{markers[0].removesuffix('/_SUCCESS')}" if markers else None
