"""Predefined corpus queries with production parameters.

Each reads from a directory containing ``documents``, ``labels``, ``benchmark`` or ``pages`` as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.chat import format_prefix_trees, read_conversations
from tickloom.llm.chat_template import read_vocabulary
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.decontamination import contamination_report
from tickloom.llm.language import fit_language_model, identify_language
from tickloom.llm.line_dedup import LineIndex
from tickloom.llm.mixing import plan_mix
from tickloom.llm.quality import calibrate_cutoffs, evaluate_quality
from tickloom.llm.simhash import cluster_by_simhash
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.toxicity import fit_toxicity, score_toxicity
from tickloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df

TOXICITY_THRESHOLD = 0.3
QUALITY_STRATA = ("lang",)
# Assigned round-robin to the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)
# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on the labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scores = score_toxicity(documents, model, TOXICITY_THRESHOLD)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and SHA-256 of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = LineIndex.build(documents).deduplicate(documents)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality measures and apply the base rules and the cutoffs calibrated for its language."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *QUALITY_STRATA
    )
    cutoffs = calibrate_cutoffs(
        documents, read_table(spark, data_dir, "labels"), QUALITY_STRATA
    )
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(documents, cutoffs).select(
        "doc_id", *measures, "base_failed", "kept", "failed_rules"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the location of the best match."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained on the documents outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return the remaining text and the removed spans.

    ``has_repeats`` flags passages shared across documents. Within-document repeats are reported in separate columns.
    """
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    has_repeats = (F.col("shared_bytes") > 0).alias("has_repeats")
    has_self_repeats = (F.col("self_repeated_bytes") > 0).alias("has_self_repeats")
    self_repeats = (has_self_repeats, "self_repeated_bytes", "self_repeated_spans")
    return cleaned.select(
        "doc_id",
        has_repeats,
        "shared_bytes",
        "removed_bytes",
        "removed_spans",
        "text",
        *self_repeats,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages with no matching rule are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix weighted by ``SOURCE_WEIGHTS``, with at most three copies of each document."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def chat_digests(
    conversations: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Format conversations as prefix trees, decode each one from the tokens, and hash its turns and loss text."""
    vocabulary = read_vocabulary(vocabulary_file)
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return read_conversations(
        format_prefix_trees(conversations, vocabulary), vocabulary
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", turn_texts), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
