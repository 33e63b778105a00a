"""Tests for toxicity classification and language identification. The insults and languages are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_records, values
from tickloom.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_language,
)
from tickloom.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from tickloom.llm.words import Words

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["wazzox", "jyrqwit", "chuvvy"]
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ri to mu se".split(),
    "bb": "sch ei ung to ä".split(),
    "cc": "ño ll ri qué".split(),
}
SMALL_SAMPLE_SETTINGS = LanguageSettings(passages_per_language=1_500, buckets=1 << 12)


def to_binary_array(*texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def test_ngram_hashes_are_position_independent_and_distinct():
    texts = ["Abc, abcd!", "", "ÄBC abc 漢字", generate_text(300, 1)]
    words = Words(to_binary_array(*texts))
    hash_by_ngram = {}
    word_ids, offsets, hashes = words.subwords((2, 4))
    padded_words = [
        f" {word} " for text in texts for word in re.findall(r"\w+", text.lower())
    ]
    padded_words[4:5] = [" 漢字", "漢字 "]
    assert words.offsets.tolist() == [0, 2, 2, 6, 306]
    for word, word_id in zip(padded_words, word_ids, strict=True):
        ngrams = [
            word[start : start + size]
            for size in (2, 4)
            for start in range(len(word) - size + 1)
        ]
        for ngram, ngram_hash in zip(
            ngrams, hashes[offsets[word_id] : offsets[word_id + 1]], strict=True
        ):
            assert hash_by_ngram.setdefault(ngram, ngram_hash) == ngram_hash
    assert len(set(hash_by_ngram.values())) == len(hash_by_ngram)


def generate_toxicity_sample(doc_id):
    return (
        f"{generate_text(20, doc_id)} {INSULTS[doc_id % 3]} {generate_text(20, -doc_id)}"
        if doc_id % 5 == 0
        else generate_text(40, doc_id)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [(doc_id, generate_toxicity_sample(doc_id)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (1_000, 1), (500, 0), (5, 1)]
    docs_df = add_conflicting_columns(
        corpus(spark, [*texts, texts[5], (500, None), (None, "wazzox")])
    )
    return fit_toxicity(
        docs_df,
        table(spark, LABEL_SCHEMA, labels),
        ToxicitySettings(max_rows_per_class=200),
    )


def test_flags_unseen_texts_containing_insults(spark, toxicity_model):
    holdout_df = corpus(
        spark,
        [(doc_id, generate_toxicity_sample(doc_id)) for doc_id in range(1_000, 1_200)],
    )
    flagged_df = score_toxicity(holdout_df, toxicity_model, 0.3).filter("predicted = 1")
    assert values(flagged_df, "doc_id") == list(range(1_000, 1_200, 5))


def test_detects_inflected_insult_at_end_of_long_text(spark, toxicity_model):
    long_text = f"{generate_text(40, 1)} " * 6_000
    scored_df = score_toxicity(
        corpus(spark, [long_text, f"{long_text}JYRQWITS!"]), toxicity_model, 0.3
    )
    assert values(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_chunking_long_texts_preserves_results(toxicity_model, language_model):
    texts = to_binary_array(
        generate_toxicity_sample(5),
        f"{generate_toxicity_sample(10)} " * 5_000,
        "",
        generate_toxicity_sample(10),
        generate_toxicity_sample(1),
    )
    assert len(list(Words.in_pieces(texts))) > 1
    assert toxicity_model.score(texts)[1] == pytest.approx(
        toxicity_model.score(texts)[3]
    )
    assert language_model.logits(texts)[1] == pytest.approx(
        language_model.logits(texts)[3]
    )
    cjk_chunks = list(Words.in_pieces(to_binary_array("漢" * 500_000)))
    assert len(cjk_chunks) > 1 and sum(len(rows) for rows, _ in cjk_chunks) == 500_000


def test_scores_toxicity_for_all_edge_case_rows(spark, toxicity_model):
    rows = collect_records(
        score_toxicity(
            add_conflicting_columns(
                corpus(spark, [*EDGE_CASE_TEXTS, (1, ""), (None, "x")])
            ),
            toxicity_model,
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row["score"] < 0.3 for row in rows
    )
    empty_text_score = 1 / (1 + math.exp(-toxicity_model.intercept))
    assert [row["score"] for row in rows if row["doc_id"] in (0, 1)] == pytest.approx(
        [empty_text_score] * 3
    )
    assert score_toxicity(corpus(spark, []), toxicity_model).isEmpty()


@pytest.mark.parametrize(
    "labels, share",
    [([], 0.1), ([(0, 0), (1, 0)], 0.1 / 3), ([(0, 0), (1, 1)], 1.1 / 3)],
)
def test_toxicity_falls_back_to_class_prior_without_training_features(
    spark, labels, share
):
    model = fit_toxicity(
        corpus(spark, ["", None][: len(labels)]), table(spark, LABEL_SCHEMA, labels)
    )
    assert model.score(to_binary_array("", "wazzox")).tolist() == pytest.approx(
        [share] * 2
    )


def create_multilingual_corpus(spark, doc_ids, word_count_fn):
    languages = [sorted(SYLLABLES_BY_LANGUAGE)[doc_id % 3] for doc_id in doc_ids]
    texts = [
        (doc_id, generate_text(word_count_fn(), doc_id, SYLLABLES_BY_LANGUAGE[lang]))
        for doc_id, lang in zip(doc_ids, languages)
    ]
    return corpus(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def language_model(spark):
    invalid_df = corpus(
        spark,
        [(900, None), (901, "123"), (None, "kari"), (None, "kari")],
        lang=["xx", "yy", None, "aa"],
    )
    return fit_language_model(
        add_conflicting_columns(
            create_multilingual_corpus(spark, range(240), lambda: 50).union(invalid_df)
        ),
        SMALL_SAMPLE_SETTINGS,
    )


def test_identifies_language_of_unseen_texts_with_calibrated_scores(
    spark, language_model
):
    rng = random.Random(0)
    holdout_df = create_multilingual_corpus(
        spark, range(1_000, 2_500), lambda: rng.choice([1, 2, 5, 30])
    )
    rows = collect_records(
        identify_language(holdout_df, language_model).join(holdout_df, "doc_id")
    )
    correct, scores, rejected = np.array(
        [(r["lang"] == r["lang_pred"], r["score"], r["rejected"]) for r in rows]
    ).T
    assert language_model.languages == ("aa", "bb", "cc")
    assert correct.mean() > 0.97 and correct[rejected == 0].mean() >= correct.mean()
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.02)


def test_language_prediction_uses_full_text(spark, language_model):
    text = f"{generate_text(20_000, 1, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(90_000, 2, SYLLABLES_BY_LANGUAGE['cc'])}"
    assert values(
        identify_language(corpus(spark, [text], lang=["bb"]), language_model),
        "lang_pred",
    ) == ["cc"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, language_model
):
    cyrillic_text = generate_text(
        300, 1, ["да", "не", "ко", "жи", "ру", "мы", "шт", "ол"]
    )
    docs_df = add_conflicting_columns(
        corpus(
            spark,
            [
                *EDGE_CASE_TEXTS,
                (50, cyrillic_text),
                (50, cyrillic_text),
                (None, "kari"),
            ],
        )
    )
    predictions_df = identify_language(docs_df, language_model)
    rows = collect_by_id(predictions_df)
    assert predictions_df.count() == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row["score"] <= 1 for row in rows.values()
    )
    undetermined = {
        doc_id: (row["score"], row["rejected"])
        for doc_id, row in rows.items()
        if row["lang_pred"] == "und"
    }
    assert undetermined == dict.fromkeys([0, 1, 2, 3, 6], (0, True))
    assert rows[50]["rejected"] and rows[50]["lang_pred"] in SYLLABLES_BY_LANGUAGE
    assert (
        values(
            identify_language(corpus(spark, [None, "1 2"]), language_model), "lang_pred"
        )
        == ["und"] * 2
    )
    assert identify_language(corpus(spark, []), language_model).isEmpty()


def test_language_model_handles_empty_and_single_row_training_sets(spark):
    docs_df = corpus(spark, ["some text"], lang=["aa"])
    for train_df, expected in [(docs_df.limit(0), ("und", 0)), (docs_df, ("aa", 1))]:
        model = fit_language_model(
            train_df, LanguageSettings(passages_per_language=20, buckets=64, epochs=1)
        )
        assert values(identify_language(docs_df, model), "lang_pred", "score") == [
            expected
        ]


def test_training_does_not_depend_on_partitioning(spark):
    docs_df = create_multilingual_corpus(spark, range(60), lambda: 20)
    settings = LanguageSettings(passages_per_language=200, buckets=256, epochs=1)
    model_a, model_b = (
        fit_language_model(docs_df.repartition(n_partitions), settings)
        for n_partitions in (1, 5)
    )
    assert (
        np.array_equal(model_a.embeddings, model_b.embeddings)
        and model_a.temperature == model_b.temperature
    )
