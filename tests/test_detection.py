"""Tests for feature engineering and anomaly detection rules, using hand-built models."""

import math

import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    assert_same_table,
    create_df,
    generate_trades_df,
    measured_work,
    generate_random_trades,
    collect_records,
    make_stump_model,
    trade,
    values,
)
from tickloom.jobs import detector
from tickloom.operators import detection, evaluation, forest_tasks
from tickloom.operators.features import trade_features
from tickloom.operators.forest import score_isolation_forest
from tickloom.schemas import MODEL_SCHEMA
from tickloom.sources.stores import ModelStore


@pytest.mark.parametrize("newest_first", [False, True])
def test_features_match_brute_force_across_slices(spark, many_slices, newest_first):
    trades = generate_random_trades(3_000)
    expected = {
        row["trade_id"]: vector
        for series in brute_force.by_symbol(trades, newest_first=newest_first).values()
        for row, vector in zip(series, brute_force.features(series))
    }
    rows = collect_records(
        trade_features(create_df(spark, trades), newest_first=newest_first)
    )
    assert len(rows) == len(trades)
    for row in rows:
        assert list(row["features"].values()) == pytest.approx(
            expected[row["trade_id"]], rel=1e-12, abs=1e-12
        )


def test_undefined_features_default_to_zero(spark):
    price_volume_pairs = [("0.10", 1), ("0.20", 2), ("-0.30", -3), ("0", 0), ("5", 7)]
    trades = create_df(
        spark,
        [
            trade(second, second, "AAA", *pair)
            for second, pair in enumerate(price_volume_pairs)
        ],
    )
    first, _, zero_mean, _, after_zero = collect_records(
        trade_features(trades).orderBy("trade_ts").select("features.*")
    )
    assert (
        first["price_change"]
        == first["price_volatility"]
        == first["volume_change"]
        == 0
    )
    assert zero_mean["price_deviation_from_ma"] == zero_mean["volume_ratio"] == 0
    assert after_zero["price_change"] == after_zero["volume_change"] == 0


def test_outliers_require_zscore_strictly_above_three(spark):
    trades = create_df(
        spark, [trade(price, price=price) for price in ["130.00", "130.01", "69.99"]]
    )
    result = detection.zscore_outliers(
        trades, create_df(spark, [make_stump_model()], MODEL_SCHEMA)
    )
    assert values(result, "trade_id", "types") == [
        ("130.01", "price"),
        ("69.99", "price"),
    ]


def test_zero_stddev_gives_infinite_zscore_for_any_deviation(spark):
    trades = create_df(
        spark,
        [
            trade("same"),
            trade("other", price="100.01"),
            trade("same but large", volume=999),
        ],
    )
    result = detection.zscore_outliers(
        trades, create_df(spark, [make_stump_model(price_std=0.0)], MODEL_SCHEMA)
    )
    assert values(result, "trade_id", "price_z", "types") == [
        ("other", math.inf, "price"),
        ("same but large", None, "volume"),
    ]


def test_anomaly_types_are_ordered_and_split_ties_take_left_branch(spark):
    trades = [
        trade("all", price="500", volume=1_001),
        trade("on the split", volume=1_000),
        trade("quiet"),
    ]
    unmodelled = [
        trade(symbol, symbol=symbol, volume=9_999) for symbol in ["A", "AAA ", "aaa"]
    ]
    result = detection.detect_anomalies(
        create_df(spark, trades + unmodelled),
        create_df(spark, [make_stump_model()], MODEL_SCHEMA),
    )
    assert values(result, "trade_id", "types") == [
        ("all", "pattern, price, volume"),
        ("on the split", "volume"),
    ]


def test_downstream_filter_does_not_change_scores(spark, many_slices):
    trades = create_df(spark, generate_random_trades(300))
    models = create_df(spark, [make_stump_model("HOT")], MODEL_SCHEMA)
    scored = score_isolation_forest(trades, models)
    expected = sorted(
        (row["trade_id"], row["score"])
        for row in collect_records(scored)
        if row["volume"] > 5_000
    )
    assert values(scored.filter("volume > 5000"), "trade_id", "score") == expected != []


def test_incremental_detection_matches_full_recompute(spark, many_slices):
    model = make_stump_model("HOT", price_std=1e9, volume_std=1e12)
    model["trees"][0] |= {
        "feature_index": [11, -1, -1],
        "split_value": [100.0, 0.0, 0.0],
    }
    trades = create_df(spark, generate_random_trades(600))
    models = create_df(spark, [model], MODEL_SCHEMA)
    is_new = "trade_id > 'r00500' AND minute(trade_ts) > 20"
    result = detection.detect_incremental_anomalies(
        trades.filter(is_new), trades.filter(f"NOT ({is_new})"), models
    )
    assert not result.isEmpty()
    assert_same_table(
        result,
        detection.detect_anomalies(trades, models)
        .filter(is_new)
        .select(*result.columns),
    )


def test_threshold_sweep_returns_all_rows_without_models(spark):
    result = evaluation.zscore_threshold_sweep(
        create_df(spark, [trade(1)]), create_df(spark, [], MODEL_SCHEMA)
    )
    assert values(result, "flagged") == [0] * 33


@pytest.fixture
def model_location(spark, tmp_path):
    ModelStore(spark, f"{tmp_path}/models").save(
        create_df(spark, [make_stump_model()], MODEL_SCHEMA)
    )
    return f"{tmp_path}/models"


def test_analyze_recent_reports_latest_five_findings_and_total_count(
    spark, model_location, caplog
):
    caplog.set_level("INFO", "tickloom")
    trades = [trade(second, second, volume=5_000) for second in range(9)] + [
        trade("x", 20, "NEW")
    ]
    analysis = detector.analyze_recent(
        create_df(spark, trades), model_location, limit=8
    )
    reported = values(analysis.report(), "finding_no", "trade_id", "all_findings")
    assert reported == [
        (finding_no, str(9 - finding_no), 7) for finding_no in range(1, 6)
    ]
    assert values(analysis.skipped, "symbol") == ["NEW"]
    assert "Anomalies found: 7" in caplog.text and "['NEW']" in caplog.text


def test_missing_model_store_or_symbol_is_logged_without_raising(
    spark, model_location, tmp_path, caplog
):
    trades = create_df(spark, [trade(1, volume=5_000)])
    assert detector.analyze_recent(trades, f"{tmp_path}/nowhere").findings.isEmpty()
    assert "no model store" in caplog.text
    assert detector.analyze_recent(
        trades, model_location, symbol="IDLE"
    ).findings.isEmpty()
    assert "no trades to analyse for 'IDLE'" in caplog.text


@pytest.mark.parametrize("count", [50, detector.MAX_LOGGED_SYMBOLS + 1])
def test_every_skipped_symbol_is_reported(spark, model_location, caplog, count):
    symbols = [f"S{i:04d}" for i in range(count)]
    _, skipped = detector.scan_history(
        create_df(spark, [trade(symbol, symbol=symbol) for symbol in symbols]),
        model_location,
    )
    assert values(skipped, "symbol") == symbols
    _, log_detail = caplog.messages[-1].split(
        f"Skipped {count} symbols for lack of a model: "
    )
    assert (
        log_detail == str(symbols)
        or values(spark.read.parquet(log_detail.split()[-1]), "symbol") == symbols
    )


def test_scan_history_makes_three_passes_and_filters_unmodelled_trades_before_shuffle(
    spark, model_location, tmp_path
):
    generate_trades_df(spark, 0, 100_000).replace("S0", "AAA").write.parquet(
        f"{tmp_path}/trades"
    )
    with measured_work(spark) as io_metrics:
        detector.scan_history(
            spark.read.parquet(f"{tmp_path}/trades"), model_location
        ).rows.collect()
    assert (
        100_000 < io_metrics["read"] < 301_000
        and 10_000 <= io_metrics["shuffled"] < 12_000
    )


def test_score_batches_raises_instead_of_reusing_model_across_symbols(spark):
    cast_exprs = ", ".join(
        f"CAST({part} AS array<double>)" for part in forest_tasks.MODEL_PARTS
    )
    model = (
        create_df(spark, [make_stump_model()], MODEL_SCHEMA)
        .selectExpr(f"array({cast_exprs})")
        .first()[0]
    )
    models = pa.array([model, []])
    features = pa.array([[0.0] * 13] * 2)
    assert next(forest_tasks.score_batches([(pa.array([1, 1]), models, features)]))[
        1
    ].is_valid
    with pytest.raises(RuntimeError, match="without the model of its symbol"):
        next(forest_tasks.score_batches([(pa.array([1, 2]), models, features)]))
