"""Language identification: averaged embeddings of hashed subwords, a linear softmax, and calibrated rejection.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017). Stochastic gradient
descent runs in parallel on shards of the training passages, and the parameters are averaged after each epoch.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import (
    BLOCK_BYTES,
    split_into_blocks,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.llm.corpus import doc_id, uniform, utf8_text, text_or_empty
from tickloom.llm.words import Words
from tickloom.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 4_096

_SUBWORD_SIZES = (2, 3, 4)
_SHORTEST_PASSAGE, _LONGEST_PASSAGE = 8, 256
# Hold out one in N documents for calibration, for languages with at least 2N documents.
_CALIBRATION_SPLIT_MODULUS = 5
_TEMPERATURES = 2.0 ** np.arange(-2, 2.25, 0.25)


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings for the language identifier.

    About ``passages_per_language`` short passages are sampled evenly across each language's documents, at random
    offsets. The rejection threshold is the lowest confidence at which predictions on held-out documents reach
    ``target_precision``, and is never lower than ``min_confidence``.
    """

    passages_per_language: int = 10_000
    buckets: int = 1 << 16
    dimensions: int = 16
    epochs: int = 3
    shards: int = 4
    learning_rate: float = 0.5
    target_precision: float = 0.995
    min_confidence: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``embeddings`` has one row per hash bucket and ``output`` has one column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of logits per text: its mean subword embedding multiplied by the output layer."""
        sums = np.zeros((self.embeddings.shape[1], len(texts)))
        counts = np.zeros(len(texts))
        for text_indices, words in Words.in_pieces(texts):
            vocab_ids, offsets, hashes = words.subwords(_SUBWORD_SIZES)
            word_vectors = np.add.reduceat(
                self.embeddings.take(self.buckets(hashes), axis=0), offsets[:-1]
            )
            sums += [
                np.bincount(text_indices, component[vocab_ids], len(texts))
                for component in word_vectors.T.copy()
            ]
            counts += np.bincount(text_indices, np.diff(offsets)[vocab_ids], len(texts))
        return (sums / np.maximum(counts, 1)).T @ self.output

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(len(self.embeddings)) >> np.uint64(32)
        ).view(np.int64)


def fit_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. ``doc_id`` only seeds sampling; other columns are ignored.

    Rows with a null ``lang`` or no letters are skipped, and duplicate rows each count. If no training rows remain,
    the returned model has no languages.
    """
    labelled = documents.where(F.col("lang").isNotNull() & _has_letter()).select(
        "doc_id", "lang", "text"
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it cannot hold languages."
        )
    rng = np.random.default_rng(settings.seed)
    model = LanguageModel(
        languages=tuple(sorted(doc_counts)),
        embeddings=np.zeros((settings.buckets, settings.dimensions), np.float32),
        output=rng.standard_normal((settings.dimensions, len(doc_counts)), np.float32),
    )
    if not doc_counts:
        return model

    passages = materialize(
        _sample_passages(labelled, doc_counts, settings).repartition(settings.shards)
    )
    for epoch in range(settings.epochs):
        model = _train_epoch(
            model, passages.where(~F.col("calibrates")), epoch, settings
        )
    return _calibrate(model, passages.where("calibrates"), settings)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Predictions use the full text, no other column, and need no shuffle. Every input row gets one result, including
    duplicates and rows with a null id. If the text is null or has no letters, or the model has no languages, the row
    is labelled ``und`` with score 0 and rejected. Ties go to the language that sorts first.
    """

    def predict(block: pa.RecordBatch) -> dict:
        probs = np.zeros((len(block), 1 + len(model.languages)))
        if model.languages:
            has_letter = block["has_letter"].to_numpy(zero_copy_only=False)
            probs[has_letter, 1:] = _softmax(
                model.logits(block["text"])[has_letter] / model.temperature
            )
        predicted_languages = pa.array([UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        return {
            "doc_id": block["doc_id"],
            "lang_pred": predicted_languages,
            "score": probs.max(axis=1),
        }

    texts = documents.select(doc_id(), _has_letter().alias("has_letter"), utf8_text())
    predictions = map_blocks(
        texts, predict, "doc_id bigint, lang_pred string, score double"
    )
    return predictions.withColumn("rejected", F.col("score") <= model.threshold)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_passages(
    labelled: DataFrame, doc_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample passages of log-uniform length, split by document into training and calibration sets."""
    languages = sorted(doc_counts)
    seed = F.lit(settings.seed)
    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    n_docs = F.lit([doc_counts[language] for language in languages])[label]
    n_samples = F.floor(
        settings.passages_per_language / n_docs + uniform("origin")
    ).cast("int")
    is_holdout = (n_docs >= 2 * _CALIBRATION_SPLIT_MODULUS) & (
        F.pmod("origin", F.lit(_CALIBRATION_SPLIT_MODULUS)) == 0
    )
    samples = (
        labelled.withColumn("origin", F.xxhash64("doc_id", "text", seed))
        .withColumns(
            {
                "label": label,
                "draws": n_samples,
                "calibrates": is_holdout,
                "chars": F.length("text"),
            }
        )
        .where(F.col("draws") > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
    )
    length_factor = F.pow(
        F.lit(_LONGEST_PASSAGE / _SHORTEST_PASSAGE),
        uniform("origin", "draw", F.lit("length")),
    )
    length = F.least((_SHORTEST_PASSAGE * length_factor).cast("int"), "chars")
    start = (
        uniform("origin", "draw", F.lit("start")) * (F.col("chars") - length + 1)
    ).cast("int") + 1
    passage = F.substring("text", start, length).cast("binary")
    return samples.select(
        "label",
        "calibrates",
        F.xxhash64("origin", "draw").alias("place"),
        passage.alias("text"),
    )


def _train_epoch(
    model: LanguageModel, passages: DataFrame, epoch: int, settings: LanguageSettings
) -> LanguageModel:
    """Run one SGD epoch on each shard, starting from ``model``, and average the resulting parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        order = np.random.default_rng([settings.seed, epoch]).permutation(len(shard))
        learning_rates = settings.learning_rate * (
            1 - (epoch + np.arange(len(shard)) / len(shard)) / settings.epochs
        )
        shard_model = _run_sgd(
            model, shard.sort_by("place").take(order), learning_rates
        )
        parameters = {
            "embeddings": [shard_model.embeddings.ravel()],
            "output": [shard_model.output.ravel()],
        }
        return pa.table({"shard": shard["shard"][:1], **parameters})

    sharded = passages.withColumn(
        "shard", F.pmod("place", F.lit(settings.shards)).cast("int")
    )
    shards = sharded.repartitionById(settings.shards, "shard").groupBy("shard")
    results = shards.applyInArrow(
        train_shard, "shard int, embeddings array<float>, output array<float>"
    ).toArrow()
    if not len(results):
        return model

    def average_weights(name: str) -> np.ndarray:
        shard_weights = (
            results[name][int(row)].values.to_numpy()
            for row in np.argsort(results["shard"].to_numpy())
        )
        return (sum(shard_weights) / len(results)).reshape(getattr(model, name).shape)

    return replace(
        model,
        embeddings=average_weights("embeddings"),
        output=average_weights("output"),
    )


def _run_sgd(
    model: LanguageModel, passages: pa.Table, learning_rates: np.ndarray
) -> LanguageModel:
    """Take one gradient step on the cross-entropy loss for each passage, in order."""
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    learning_rates = iter(learning_rates.tolist())
    for block in split_into_blocks(passages.to_batches(), "text", BLOCK_BYTES):
        words = Words(block["text"])
        vocab_ids, offsets, hashes = words.subwords(_SUBWORD_SIZES)
        counts = np.diff(offsets)[vocab_ids]
        buckets = model.buckets(hashes)[concat_ranges(offsets[vocab_ids], counts)]
        for label, features in zip(
            block["label"].to_pylist(),
            np.split(buckets, lengths_to_offsets(counts)[words.offsets[1:-1]]),
        ):
            feature_ids, feature_counts = np.unique(features, return_counts=True)
            frequencies = (feature_counts / max(len(features), 1)).astype(np.float32)
            hidden = frequencies @ embeddings[feature_ids]
            error = _softmax(hidden @ output)
            error[label] -= 1
            error *= next(learning_rates)
            embeddings[feature_ids] -= np.outer(frequencies, output @ error)
            output -= np.outer(hidden, error)
    return replace(model, embeddings=embeddings, output=output)


def _calibrate(
    model: LanguageModel, passages: DataFrame, settings: LanguageSettings
) -> LanguageModel:
    """Select the temperature that minimizes log loss, then the lowest threshold that meets the target precision."""

    def evaluate(block: pa.RecordBatch) -> dict:
        labels = block["label"].to_numpy()
        probs = _softmax(model.logits(block["text"]) / _TEMPERATURES[:, None, None])
        return {
            "temperature": np.repeat(_TEMPERATURES, len(block)),
            "confidence": probs.max(axis=2).ravel(),
            "correct": (probs.argmax(axis=2) == labels).ravel(),
            "loss": -np.log(probs[:, np.arange(len(block)), labels] + 1e-12).ravel(),
        }

    schema = "temperature double, confidence double, correct boolean, loss double"
    bins = (
        map_blocks(passages, evaluate, schema, size=BLOCK_BYTES // len(_TEMPERATURES))
        .groupBy(
            "temperature",
            ((F.ceil(F.col("confidence") * 100) - 1) / 100).alias("above"),
        )
        .agg(
            F.count("*").alias("passages"),
            F.count_if("correct").alias("correct"),
            F.sum("loss").alias("loss"),
        )
        .toPandas()
    )
    if bins.empty:
        return replace(model, threshold=settings.min_confidence)
    temperature = bins.groupby("temperature")["loss"].sum().round(6).idxmin()
    bins = bins[bins["temperature"] == temperature].sort_values(
        "above", ascending=False
    )
    meets_precision = (
        bins["correct"].cumsum()
        >= settings.target_precision * bins["passages"].cumsum()
    )
    threshold = max(
        settings.min_confidence, min(bins["above"][meets_precision], default=1.0)
    )
    return replace(model, temperature=float(temperature), threshold=float(threshold))
