"""Tests for model training and maintenance, validated against pure-Python reference implementations."""

import math
import random
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    at,
    create_df,
    generate_random_trades,
    collect_records,
    session_settings,
    make_stump_model,
    trade,
    values,
)
from tickloom.jobs import detector
from tickloom.operators import training, upkeep
from tickloom.operators.backtest import walk_forward_zscores
from tickloom.operators.classifier import predict_label_probabilities
from tickloom.operators.clipping import CELL_RESOLUTION, clipped_baselines
from tickloom.plans.models import HELD_OUT_FROM
from tickloom.schemas import MODEL_SCHEMA
from tickloom.sources.datasets import Dataset
from tickloom.sources.stores import ModelStore

DAY = 86_400

HISTORY = [
    *generate_random_trades(1_500, symbols=["HOT"] * 9 + ["AAA"]),
    *[trade(f"few{i}", i, "NINETEEN") for i in range(19)],
    *[trade(f"flat{i}", 0, "TWENTY", "0.37", 2**31 - 1) for i in range(20)],
]
HISTORY_BY_SYMBOL = brute_force.by_symbol(HISTORY)


@pytest.fixture(scope="module")
def models(spark):
    return {
        model["symbol"]: model
        for model in collect_records(training.train_models(create_df(spark, HISTORY)))
    }


def test_training_requires_20_trades_and_uses_oldest_1000(models):
    sizes = {
        symbol: (model["n_train"], model["sample_size"])
        for symbol, model in models.items()
    }
    assert sizes == {
        "HOT": (1000, 256),
        "AAA": (len(HISTORY_BY_SYMBOL["AAA"]),) * 2,
        "TWENTY": (20, 20),
    }
    assert models["HOT"]["last_trade_id"] == HISTORY_BY_SYMBOL["HOT"][999]["trade_id"]


@pytest.mark.parametrize("symbol", ["HOT", "AAA"])
def test_model_statistics_match_training_data(models, symbol):
    model = models[symbol]
    vectors = brute_force.features(HISTORY_BY_SYMBOL[symbol][:1000])
    columns = list(zip(*vectors))
    assert model["feature_mean"] == pytest.approx(
        [statistics.fmean(column) for column in columns]
    )
    assert model["feature_scale"] == pytest.approx(
        [statistics.pstdev(column) or 1 for column in columns]
    )
    assert [model["price_std"], model["volume_std"]] == pytest.approx(
        list(map(statistics.stdev, columns[:2]))
    )
    scores = [brute_force.score(vector, model) for vector in vectors]
    assert model["threshold"] == pytest.approx(
        statistics.quantiles(scores, n=20, method="inclusive")[0]
    )
    assert model["flagged_rows"] == math.ceil((len(vectors) - 1) / 20)


def test_identical_trades_produce_exact_baseline_and_single_node_trees(models):
    model = models["TWENTY"]
    assert (model["price_mean"], model["price_std"], model["volume_std"]) == (
        0.37,
        0,
        0,
    )
    assert set(model["feature_scale"]) == {1}
    assert {len(tree["node_size"]) for tree in model["trees"]} == {1}
    assert (model["threshold"], model["flagged_rows"]) == (pytest.approx(-0.5), 0)


def test_trees_are_well_formed(models):
    def validate_and_get_depth(tree, node):
        children = [tree["left_child"][node], tree["right_child"][node]]
        if tree["feature_index"][node] == -1:
            assert children == [-1, -1] and tree["node_size"][node] > 0
            return 0
        assert (
            sum(tree["node_size"][child] for child in children)
            == tree["node_size"][node]
        )
        return 1 + max(validate_and_get_depth(tree, child) for child in children)

    trees = models["HOT"]["trees"]
    assert len({str(tree) for tree in trees}) == 100
    assert {
        (tree["node_size"][0], validate_and_get_depth(tree, 0)) for tree in trees
    } == {(256, 8)}


def test_scores_are_close_to_reference_forest(models):
    vectors = brute_force.features(HISTORY_BY_SYMBOL["HOT"][:1000])
    scores = np.array([brute_force.score(vector, models["HOT"]) for vector in vectors])
    assert (
        np.abs(
            scores
            - brute_force.fit_and_score_reference_forest(vectors, random.Random(1))
        ).mean()
        < 0.02
    )


def test_training_is_independent_of_input_order(spark, models):
    shuffled_df = create_df(
        spark, random.Random(3).sample(HISTORY, len(HISTORY))
    ).repartition(5)
    assert {
        model["symbol"]: model
        for model in collect_records(training.train_models(shuffled_df))
    } == models


def test_history_is_scored_with_reloaded_models(
    spark, many_slices, models, tmp_path, caplog
):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result_df = detector.train_and_score(
            create_df(spark, HISTORY), str(tmp_path / "models")
        ).rows
        rows = {row["trade_id"]: row for row in collect_records(result_df)}
    assert "too few trades: ['NINETEEN']" in caplog.text
    assert len(rows) == len(HISTORY) - 19
    for symbol, model in models.items():
        for i, (record, vector) in enumerate(
            zip(
                HISTORY_BY_SYMBOL[symbol],
                brute_force.features(HISTORY_BY_SYMBOL[symbol]),
            )
        ):
            row = rows[record["trade_id"]]
            assert row["score"] == pytest.approx(
                brute_force.score(vector, model), rel=1e-12
            )
            assert row["in_training"] == (i < 1000)
            assert row["pattern_flag"] == (row["score"] < model["threshold"])
            assert row["price_flag"] == (
                abs(vector[0] - model["price_mean"]) > 3 * model["price_std"]
            )


def test_empty_history_preserves_saved_models(spark, tmp_path, caplog):
    ModelStore(spark, str(tmp_path)).save(
        create_df(spark, [make_stump_model()], MODEL_SCHEMA)
    )
    assert values(
        detector.train(create_df(spark, []), str(tmp_path)).rows, "symbol"
    ) == ["AAA"]
    assert "no trades to train on" in caplog.text


def test_recalibration_uses_exact_quantile(spark, many_slices, models, tmp_path):
    saved_models = [
        {**models["HOT"], "contamination": 0.13},
        make_stump_model("AAA"),
        make_stump_model("NINETEEN"),
        make_stump_model("IDLE"),
    ]
    ModelStore(spark, f"{tmp_path}/old").save(
        create_df(spark, saved_models, MODEL_SCHEMA)
    )
    result_df = detector.recalibrate(
        create_df(spark, HISTORY), f"{tmp_path}/old", f"{tmp_path}/new"
    )
    rows = {row["symbol"]: row for row in collect_records(result_df)}
    recalibrated_models = {
        row["symbol"]: row
        for row in collect_records(ModelStore(spark, f"{tmp_path}/new").load())
    }
    for model in saved_models:
        row, recalibrated_model = (
            rows[model["symbol"]],
            recalibrated_models[model["symbol"]],
        )
        scores = [
            brute_force.score(vector, model)
            for vector in brute_force.features(
                HISTORY_BY_SYMBOL.get(model["symbol"], [])
            )
        ]
        expected_threshold = (
            np.quantile(scores, model["contamination"])
            if len(scores) >= 20
            else model["threshold"]
        )
        assert (row["scored_trades"], row["old_flagged"]) == (
            len(scores),
            sum(s < model["threshold"] for s in scores),
        )
        assert (
            row["new_threshold"]
            == recalibrated_model["threshold"]
            == pytest.approx(expected_threshold, rel=1e-12)
        )
        assert recalibrated_model["trees"] == model["trees"]


def test_refresh_trains_only_new_and_stale_symbols_on_latest_trades(spark):
    def make_drifted_trades(symbol, outlier_count, trade_count):
        return [
            trade(f"{symbol}{n}", n, symbol, "200" if n < outlier_count else "100")
            for n in range(trade_count)
        ]

    trades = [
        *HISTORY_BY_SYMBOL["HOT"],
        *make_drifted_trades("QUARTER", 5, 20),
        *make_drifted_trades("STALE", 6, 20),
        *make_drifted_trades("THIN", 19, 19),
    ]
    saved_models_df = create_df(
        spark,
        [make_stump_model(symbol) for symbol in ["QUARTER", "STALE", "THIN", "IDLE"]],
        MODEL_SCHEMA,
    )
    rows = {
        row["symbol"]: row
        for row in collect_records(
            upkeep.refreshed_models(create_df(spark, trades), saved_models_df)
        )
    }
    assert {
        symbol: (row["outcome"], len(row["trees"])) for symbol, row in rows.items()
    } == {
        "HOT": ("added", 100),
        "STALE": ("retrained", 100),
        **dict.fromkeys(["QUARTER", "THIN", "IDLE"], ("kept", 1)),
    }
    [expected_model] = collect_records(
        training.train_models(create_df(spark, HISTORY_BY_SYMBOL["HOT"][-1000:]))
    )
    assert rows["HOT"] == {**expected_model, "outcome": "added"}


def test_standardized_training_rows_have_zero_mean_and_unit_variance(
    spark, many_slices
):
    rows = collect_records(
        training.standardized_history(create_df(spark, HISTORY)).filter(
            "in_training AND symbol = 'HOT'"
        )
    )
    matrix = np.array([list(row.values())[3:] for row in rows])
    assert len(rows) == 1000
    assert matrix.mean(0) == pytest.approx(0, abs=1e-9)
    assert matrix.std(0) == pytest.approx([1] * 8 + [0] + [1] * 4)


def clip(samples):
    iterations = 0
    while True:
        mean, variance = statistics.mean(samples), statistics.variance(samples)
        inliers = [sample for sample in samples if (sample - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(samples):
            return [
                iterations,
                len(inliers),
                float(mean),
                math.sqrt(variance),
                float(min(inliers)),
                float(max(inliers)),
            ]
        samples, iterations = inliers, iterations + 1


@pytest.mark.parametrize("resolution", [CELL_RESOLUTION, 3])
def test_sigma_clipping_matches_iterative_reference_at_any_resolution(
    spark, resolution
):
    rng = random.Random(5)
    heavy_tail_trades = [
        trade(f"h{n}", symbol="TAIL", volume=int(100 * rng.paretovariate(2)) - 150)
        for n in range(300)
    ]
    three_sigma_boundary_trades = [
        trade(f"e{n}", symbol="EDGE", volume=volume)
        for n, volume in enumerate([7] * 33 + [6, 6, 8, 8])
    ]
    trades = [*HISTORY, *heavy_tail_trades, *three_sigma_boundary_trades]
    rows = collect_records(
        clipped_baselines(create_df(spark, trades), resolution=resolution)
    )
    assert len(rows) == 10
    for row in rows:
        samples = [
            Fraction(record[row["measure_name"]])
            for record in trades
            if record["symbol"] == row["symbol"]
        ]
        assert list(row.values())[2:] == pytest.approx([len(samples), *clip(samples)])


def test_walk_forward_scores_each_day_against_preceding_trades(spark):
    trades = generate_random_trades(900, span_seconds=12 * DAY)
    expected = {}
    for symbol, symbol_trades in brute_force.by_symbol(trades).items():
        for day in {row["trade_ts"].date() for row in symbol_trades}:
            train_prices = [
                float(row["price"])
                for row in symbol_trades
                if row["trade_ts"].date() < day
            ][-30:]
            test_prices = [
                float(row["price"])
                for row in symbol_trades
                if row["trade_ts"].date() == day
            ]
            if len(train_prices) >= 20:
                mean, stddev = statistics.fmean(train_prices), statistics.stdev(
                    train_prices
                )
                flagged_count = sum(
                    abs(price - mean) > 3 * stddev for price in test_prices
                )
                expected[symbol, day] = pytest.approx(
                    [len(train_prices), mean, stddev, len(test_prices), flagged_count]
                )
    result_df = walk_forward_zscores(create_df(spark, trades), max_rows=30)
    rows = values(
        result_df,
        "symbol",
        "trade_day",
        "n_train",
        "price_mean",
        "price_std",
        "trade_count",
        "price_flags",
    )
    assert {row[:2]: list(row[2:]) for row in rows} == expected


def test_classifier_beats_base_rate_without_label_leakage(spark, data_root):
    trades_df = Dataset(spark, f"{data_root}/sf0.01").trades()
    is_training_row = F.col("trade_ts") < F.lit(HELD_OUT_FROM)
    base_rate = (
        trades_df.filter(is_training_row)
        .agg(F.avg(F.col("is_anomaly").cast("int")))
        .first()[0]
    )
    rows = values(
        predict_label_probabilities(trades_df, HELD_OUT_FROM),
        "trade_id",
        "probability",
        "is_anomaly",
    )
    labelled = [
        (probability, label) for _, probability, label in rows if label is not None
    ]
    assert (
        sum((p - label) ** 2 for p, label in labelled)
        < sum((base_rate - label) ** 2 for _, label in labelled) / 2
    )

    masked_labels_df = trades_df.withColumn(
        "is_anomaly", F.when(is_training_row, F.col("is_anomaly"))
    ).repartition(3)
    assert values(
        predict_label_probabilities(masked_labels_df, HELD_OUT_FROM),
        "trade_id",
        "probability",
    ) == [row[:2] for row in rows]


@pytest.mark.parametrize("label, probability", [(True, 1.0), (False, 0.0), (None, 0.0)])
def test_single_class_or_missing_labels_fall_back_to_base_rate(
    spark, label, probability
):
    trades_df = create_df(
        spark, [trade("earlier", -1, is_anomaly=label), trade("later", 0)]
    )
    assert values(
        predict_label_probabilities(trades_df, at(0)), "probability", "predicted"
    ) == [(probability, bool(label))]
