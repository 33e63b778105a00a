"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). Every combination of cutoffs on a fixed grid is a
hypothesis, tested per stratum on labelled documents with an exact binomial test and a Bonferroni correction.
The implementation uses only DataFrame and SQL functions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    WORD_PATTERN,
    clean_binary_labels,
    bind,
    doc_id,
    group_key,
    text_or_empty,
)
from tickloom.operators.joins import can_broadcast, lookup_join, shuffled
from tickloom.session import materialize

MEASURE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
)
VERDICT_COLUMNS = ("base_failed", "failed_rules", "kept")

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents whose ``signal`` exceeds a cutoff.

    ``signal`` is a SQL expression over ``MEASURE_COLUMNS``. ``cutoffs`` lists the candidates in ascending order.
    """

    name: str
    signal: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule(
        "symbols",
        "n_symbols / n_words",
        (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 1.0, 2.0),
    ),
    Rule("duplicate_lines", "n_dup_lines / n_word_lines", (0.3, 0.5, 0.7)),
    Rule("long_words", "word_chars / n_words", (8.0, 10.0, 14.0)),
    Rule("short_words", "-word_chars / n_words", (-3.5, -3.0, -2.0)),
)


@dataclass(frozen=True)
class QualityCutoffs:
    """Calibrated cutoffs for a set of rules.

    ``table`` has one row per ``stratum``, with ``cutoffs`` (one per rule, null if disabled) and calibration counts.
    """

    strata: tuple[str, ...]
    rules: tuple[Rule, ...]
    table: DataFrame

    def save(self, path: str) -> None:
        """Write the cutoffs to a new directory. The rules are written last, so a partial save cannot be loaded."""
        self.table.write.parquet(f"{path}/table")
        metadata_json = json.dumps(
            [self.strata, [astuple(rule) for rule in self.rules]]
        )
        self.table.sparkSession.range(0, 1, 1, 1).select(
            F.lit(metadata_json)
        ).write.text(f"{path}/rules")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityCutoffs":
        """Load saved cutoffs. Rule signals are executed as SQL, so only load from a trusted path."""
        strata, rules = json.loads(spark.read.text(f"{path}/rules").first()[0])
        rules = tuple(
            Rule(name, signal, tuple(cutoffs)) for name, signal, cutoffs in rules
        )
        return cls(tuple(strata), rules, spark.read.parquet(f"{path}/table"))


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = (),
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityCutoffs:
    """Calibrate cutoffs per stratum on a holdout set, where ``labels.quality`` is 1 for good documents and 0 for bad.

    If the holdout is a random sample, then with probability ``confidence`` the combined rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, in all strata simultaneously. Among the
    combinations that meet this bound, the one with the fewest holdout errors is chosen; ties go to the most lenient.

    All rules are disabled for a stratum with too few good documents to establish the bound. Null is a separate stratum.
    Null labels and ids are ignored, duplicate rows count once, and conflicting labels resolve to good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "The false rejection rate and the confidence must lie strictly between 0 and 1."
        )
    axes = [f"level_{i}" for i in range(len(rules))]
    histogram = materialize(
        _build_holdout_histogram(documents, labels, strata, dict(zip(axes, rules)))
    )
    totals = histogram.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")
    )

    # Rejections are monotonic in one rule's cutoff, so each such chain is a fixed-sequence test and counts only once.
    settings_per_rule = sorted(len(rule.cutoffs) + 1 for rule in rules)
    n_tests = max(totals.count(), 1) * math.prod(settings_per_rule[:-1])
    max_failures = allowed_failures(
        F.col("n_good"), max_false_rejection, (1 - confidence) / n_tests
    )

    # A combination accepts the histogram bins at or below it on every axis, so take a cumulative sum along each axis.
    grid = totals.select("stratum", F.lit(0).alias("good"), F.lit(0).alias("bad"))
    for axis, rule in zip(axes, rules):
        grid = grid.withColumn(
            axis, F.explode(F.lit(list(range(len(rule.cutoffs) + 1))))
        )
    accepted = (
        grid.unionByName(histogram).repartition("stratum").groupBy("stratum", *axes)
    )
    accepted = accepted.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    for axis in axes:
        axis_window = Window.partitionBy(
            "stratum", *[other for other in axes if other != axis]
        ).orderBy(axis)
        accepted = accepted.withColumns(
            {name: F.sum(name).over(axis_window) for name in ("good", "bad")}
        )

    good_rejected = F.col("n_good") - F.col("good")
    bad_rejected = F.col("n_bad") - F.col("bad")
    leniency = sum(F.col(axis) for axis in axes)
    all_rules_disabled = leniency == sum(len(rule.cutoffs) for rule in rules)
    cutoffs = F.array(
        *[
            F.get(F.lit(list(map(float, rule.cutoffs))), axis)
            for axis, rule in zip(axes, rules)
        ]
    )
    stats = [
        "n_good",
        good_rejected.alias("good_rejected"),
        "allowed",
        "n_bad",
        bad_rejected.alias("bad_rejected"),
    ]
    sort_key = F.array(good_rejected + F.col("bad"), -leniency, *axes)
    best_cutoffs = (
        accepted.join(shuffled(totals.withColumn("allowed", max_failures)), "stratum")
        .filter((good_rejected <= F.col("allowed")) | all_rules_disabled)
        .groupBy("stratum")
        .agg(
            F.min_by(F.struct(cutoffs.alias("cutoffs"), *stats), sort_key).alias("best")
        )
    )
    return QualityCutoffs(
        tuple(strata),
        tuple(rules),
        materialize(best_cutoffs.select("stratum", "best.*")),
    )


def evaluate_quality(documents: DataFrame, cutoffs: QualityCutoffs) -> DataFrame:
    """Add ``MEASURE_COLUMNS`` computed on the full text, ``base_failed``, ``failed_rules`` (rule names) and ``kept``.

    A text fails the base rules if it has fewer than 10 words (including null or empty text) or if over 20% of its
    words are in repeated 5-grams. Strata without cutoffs use only the base rules. A value equal to a cutoff passes.
    Rows are evaluated independently, including duplicates and rows with a null id. Existing columns with the same
    names as the output columns are overwritten.
    """
    stratum = _stratum_key(cutoffs.strata)
    calibrated = shuffled(cutoffs.table.select("stratum", "cutoffs"))
    per_stratum = materialize(
        documents.select(stratum)
        .groupBy("stratum")
        .count()
        .join(calibrated, "stratum", "left")
    )
    packed = documents.drop(*MEASURE_COLUMNS, *VERDICT_COLUMNS).select(
        F.struct("*").alias("document"), stratum, "text"
    )
    measured = packed.select("document", "stratum", _compute_measures())
    measured = lookup_join(measured, per_stratum, "stratum", row_counts="count")

    base_failed = _fails_base_rules()
    violations = [
        F.when(base_failed, None).when(
            F.expr(rule.signal) > F.get("cutoffs", i), rule.name
        )
        for i, rule in enumerate(cutoffs.rules)
    ]
    flagged = measured.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": F.array_compact(F.array(*violations)),
        }
    )
    passes_all_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return flagged.withColumn("kept", passes_all_rules).select(
        "document.*", *MEASURE_COLUMNS, *VERDICT_COLUMNS
    )


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    With up to k failures, the exact (Clopper-Pearson) upper bound on the failure rate is at most ``rate``.
    """

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_term"])
        next_log_pmf = acc["log_term"] + F.log(
            (trials - k) / (k + 1) * (rate / (1 - rate))
        )
        max_failures = F.when(cdf <= alpha, k).otherwise(acc["allowed"])
        return F.struct(
            next_log_pmf.alias("log_term"),
            cdf.alias("tail"),
            max_failures.alias("allowed"),
        )

    initial_log_pmf = (trials * math.log1p(-rate)).alias("log_term")
    initial_state = F.struct(
        initial_log_pmf, F.lit(0.0).alias("tail"), F.lit(-1).alias("allowed")
    )
    return F.aggregate(
        F.sequence(F.lit(0), (trials * rate).cast("int")), initial_state, add_term
    )["allowed"]


def _build_holdout_histogram(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str],
    rules: dict[str, Rule],
) -> DataFrame:
    """Count the good and bad documents that pass the base rules, by how many cutoffs of each rule they exceed."""
    labels = materialize(clean_binary_labels(labels, "quality"))
    texts = documents.select(doc_id(), _stratum_key(strata), "text")
    if can_broadcast(labels):
        holdout = texts.join(F.broadcast(labels), "doc_id").select(
            "doc_id", "stratum", "label", _compute_measures()
        )
    else:
        # Computing measures before the join, even for unlabelled rows, is cheaper than shuffling the text.
        holdout = texts.select("doc_id", "stratum", _compute_measures()).join(
            shuffled(labels), "doc_id"
        )
    levels = [
        sum(
            F.when(F.expr(rule.signal) > cutoff, 1).otherwise(0)
            for cutoff in rule.cutoffs
        ).alias(axis)
        for axis, rule in rules.items()
    ]
    binned = (
        holdout.filter(~_fails_base_rules())
        .select("doc_id", "stratum", "label", *levels)
        .distinct()
    )
    return binned.groupBy("stratum", *rules).agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")
    )


def _stratum_key(strata: Sequence[str]) -> Column:
    """Build the ``stratum`` join key.

    Without strata the key is empty for every row. It must not be a literal, or Spark would not plan an equi-join.
    """
    return (
        group_key(*strata) if strata else F.left(group_key("doc_id"), F.lit(0))
    ).alias("stratum")


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _compute_measures() -> Column:
    """Compute all ``MEASURE_COLUMNS`` in a generator expression, so downstream filters do not recompute them."""
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_measures_struct(words: Column, lines: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
        ]
        return F.struct(
            *[
                value.cast("bigint").alias(name)
                for value, name in zip(values, MEASURE_COLUMNS)
            ]
        )

    return F.inline_outer(
        F.zip_with(F.array(words), F.array(lines), build_measures_struct)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind(bind(F.sort_array(indexed), find_duplicate_starts), count_covered)
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(ngrams, count_words_in_duplicates)
    ).otherwise(0)
