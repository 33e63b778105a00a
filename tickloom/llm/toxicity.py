"""Toxicity scoring with logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). Spark counts the n-grams per class
and MLlib fits the regression. Only the model, whose size is bounded, is collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.blocks import (
    BLOCK_BYTES,
    split_into_blocks,
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.llm.corpus import (
    clean_binary_labels,
    doc_id,
    deduplicate_by_id,
    uniform,
    utf8_text,
    text_or_empty,
)
from tickloom.llm.words import Words
from tickloom.operators.joins import shuffled, with_join_hint
from tickloom.session import materialize, get_parallelism

_EXAMPLE_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())

# Prior probability that a document is toxic, weighted as one pseudo-observation.
_TOXIC_CLASS_PRIOR = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training parameters for the toxicity classifier.

    A class with more than ``max_rows_per_class`` labelled documents is downsampled to about that size by hashing
    the id, and toxic examples are weighted by ``toxic_weight``. Both favour recall: scores are not recalibrated
    to the corpus's base rate. The model keeps at most ``max_features`` n-grams, choosing those whose counts differ
    most between classes and requiring a G statistic of at least ``min_evidence``.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8, 9, 10)
    max_rows_per_class: int = 8_000
    max_features: int = 65_536
    min_evidence: float = 8.0
    smoothing: float = 1.0
    toxic_weight: float = 3.0
    l2_penalty: float = 0.003
    iterations: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model that adds ``weights[i]`` to the log odds of a text containing the n-gram with hash ``ngrams[i]``."""

    ngram_sizes: tuple[int, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, n-gram index) matches in ``texts`` as two parallel arrays."""
        matches = []
        for text_of_word, words in Words.in_pieces(texts):
            word_ids, offsets, hashes = words.subwords(self.ngram_sizes)
            feature_indices = (
                pc.index_in(hashes.view(np.int64), pa.array(self.ngrams))
                .fill_null(-1)
                .to_numpy()
            )
            in_vocab_positions = np.flatnonzero(feature_indices >= 0)
            offsets = np.searchsorted(in_vocab_positions, offsets)
            counts = np.diff(offsets)[word_ids]
            matched_features = feature_indices[in_vocab_positions][
                concat_ranges(offsets[word_ids], counts)
            ]
            matches.append(
                pc.unique(np.repeat(text_of_word, counts) << 32 | matched_features)
            )
        pairs = np.sort(pa.chunked_array(matches).unique().to_numpy())
        return pairs >> 32, pairs.astype(np.int32)

    def score(self, texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices = self.find(texts)
        log_odds = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the text of the labelled documents. Other columns are ignored.

    Null labels and ids are dropped, duplicate ids or texts count once, and conflicting labels for an id resolve to
    toxic. If a class is missing or no n-gram is informative, the model scores every text at the smoothed toxic rate.
    """
    documents = deduplicate_by_id(
        documents.select(doc_id(), text_or_empty().alias("text"))
    )
    labels = materialize(
        clean_binary_labels(labels, "toxic").join(
            shuffled(documents.select("doc_id")), "doc_id"
        )
    )
    clean_count, toxic_count = labels.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    prior_log_odds = math.log(
        (toxic_count + _TOXIC_CLASS_PRIOR) / (clean_count + 1 - _TOXIC_CLASS_PRIOR)
    )
    intercept_only_model = ToxicityModel(
        settings.ngram_sizes, np.empty(0, np.int64), np.empty(0), prior_log_odds
    )
    if not (clean_count and toxic_count):
        return intercept_only_model

    sample_rates = [
        min(1.0, settings.max_rows_per_class / count)
        for count in (clean_count, toxic_count)
    ]
    sampled_labels = labels.where(
        uniform("doc_id", F.lit("toxicity")) < F.lit(sample_rates)[F.col("label")]
    )
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    examples = documents.join(with_join_hint(sampled_labels), "doc_id").select(
        "label", "text"
    )
    examples = materialize(examples.distinct().repartition(num_partitions))
    ratio_model = _compute_log_count_ratios(examples, settings)
    if not len(ratio_model.ngrams):
        return intercept_only_model

    # Standardising the features would undo their scaling.
    regression = LogisticRegression(
        regParam=settings.l2_penalty, maxIter=settings.iterations, standardization=False
    )
    weight = F.when(F.col("label") == 1, settings.toxic_weight).otherwise(1.0)
    features = materialize(_build_scaled_features(examples, ratio_model)).withColumn(
        "weight", weight
    )
    regression_model = regression.setWeightCol("weight").fit(features)
    weights = ratio_model.weights * regression_model.coefficients.toArray()
    return ToxicityModel(
        settings.ngram_sizes, ratio_model.ngrams, weights, regression_model.intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] for the full text, and ``predicted`` (1 if ``score >= threshold``).

    Produces one row per input row, including duplicates and null ids, without a shuffle. Null or empty texts
    are scored using only the intercept. Other columns are ignored.
    """
    scores = map_blocks(
        documents.select(doc_id(), utf8_text()),
        lambda block: {"doc_id": block["doc_id"], "score": model.score(block["text"])},
        "doc_id bigint, score double",
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_log_count_ratios(
    examples: DataFrame, settings: ToxicitySettings
) -> ToxicityModel:
    """Select the top n-grams by G statistic and weight each by its toxic-to-clean log-count ratio."""
    counts = materialize(
        _count_ngrams(examples, settings.ngram_sizes).where(
            F.col("toxic") + F.col("clean") > 1
        )
    )
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = toxic_total / (toxic_total + clean_total)

    def g_statistic_term(count_col: str, share: float) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * share
        return F.when(
            F.col(count_col) > 0,
            2 * F.col(count_col) * F.log(F.col(count_col) / expected),
        ).otherwise(0)

    def log_rate(count_col: str, share: float) -> Column:
        return F.log(F.col(count_col) / share + 2 * settings.smoothing)

    informative_ngrams = counts.select(
        "ngram",
        (
            g_statistic_term("toxic", toxic_share)
            + g_statistic_term("clean", 1 - toxic_share)
        ).alias("evidence"),
        (log_rate("toxic", toxic_share) - log_rate("clean", 1 - toxic_share)).alias(
            "ratio"
        ),
    ).where(F.col("evidence") >= settings.min_evidence)
    top_ngrams = (
        informative_ngrams.orderBy(F.desc("evidence"), "ngram")
        .limit(settings.max_features)
        .toArrow()
    )
    return ToxicityModel(
        settings.ngram_sizes,
        top_ngrams["ngram"].to_numpy(),
        top_ngrams["ratio"].to_numpy(),
    )


def _count_ngrams(examples: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Count n-gram occurrences per class, counting each word once per document.

    Words are aggregated first, so n-grams are extracted only once per distinct word.
    """
    distinct_words = F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+"))
    word_counts = (
        examples.select("label", F.explode(distinct_words).alias("text"))
        .groupBy("text")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    # Words with a common prefix share many n-grams, so colocating them improves partial aggregation before the shuffle.
    words_by_prefix = word_counts.repartition(
        get_parallelism(examples.sparkSession), F.left("text", F.lit(5))
    )

    def extract_ngrams(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        word_ids, offsets, hashes = words.subwords(sizes)
        counts = np.diff(offsets)[word_ids]
        row_indices = np.repeat(words.text_of_word, counts)
        ngrams = hashes.view(np.int64)[concat_ranges(offsets[word_ids], counts)]
        return {
            "ngram": ngrams,
            "toxic": block["toxic"].take(row_indices),
            "clean": block["clean"].take(row_indices),
        }

    schema = "ngram bigint, toxic bigint, clean bigint"
    ngrams = map_blocks(
        words_by_prefix.select(utf8_text(), "toxic", "clean"),
        extract_ngrams,
        schema,
        size=BLOCK_BYTES // len(sizes),
    )
    return ngrams.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _build_scaled_features(
    examples: DataFrame, ratio_model: ToxicityModel
) -> DataFrame:
    """Build sparse feature vectors containing the log-count ratio of each n-gram present in the text."""
    arrow_schema = to_arrow_schema(_EXAMPLE_SCHEMA)

    def vectorize(batches):
        for block in split_into_blocks(batches, "text", BLOCK_BYTES):
            text_indices, feature_indices = ratio_model.find(block["text"])
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(block))
            )
            vector_type = np.zeros(len(block), np.int8)
            size = np.full(len(block), len(ratio_model.ngrams), np.int32)
            fields = [
                vector_type,
                size,
                to_list_array(offsets, feature_indices),
                to_list_array(offsets, ratio_model.weights[feature_indices]),
            ]
            vectors = pa.StructArray.from_arrays(
                fields, arrow_schema.field("features").type.names
            )
            yield pa.record_batch([block["label"], vectors], arrow_schema.names).cast(
                arrow_schema
            )

    return examples.select("label", utf8_text()).mapInArrow(vectorize, _EXAMPLE_SCHEMA)
