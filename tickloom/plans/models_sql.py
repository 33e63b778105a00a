"""DuckDB reference queries for :mod:`tickloom.plans.models`. Tree training has no exact SQL equivalent."""

from tickloom.plans.shared_sql import (
    BASELINE_MEASURES,
    FEATURE_VALUES,
    MEAN_PRICE,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PRICE_DEVIATES,
    VOLUME_DEVIATES,
    Z_SCORES,
    Z_TESTS,
    top_n_per_symbol,
    utc_day,
    with_features,
    with_scores,
)

TRAINING_SET = f"""
SELECT trade_id, symbol, row_no, count(*) OVER (PARTITION BY symbol)::INTEGER AS n_train,
       trade_ts, price, volume, total_value
FROM {top_n_per_symbol("trades", OLDEST_FIRST, 1000)} QUALIFY n_train >= 20"""

BASELINE_STATS = (
    f"SELECT symbol, {BASELINE_MEASURES} FROM ({TRAINING_SET}) GROUP BY symbol"
)

ZSCORE_OUTLIERS = f"""
SELECT trade_id, trade_ts, symbol, price, volume, price_z, volume_z, concat_ws(', ', {Z_TESTS}) AS types
FROM (SELECT *, {Z_SCORES} FROM trades JOIN ({BASELINE_STATS}) USING (symbol)) WHERE types <> ''"""


def _standardize_sql(expr: str) -> str:
    mean, stddev = (
        f"{agg_func}({expr}) FILTER (in_training) OVER by_symbol"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"({expr} - {mean}) / CASE WHEN {stddev} < 1e-9 THEN 1 ELSE {stddev} END"


_SCALED_COLUMNS = ", ".join(
    f"{_standardize_sql(f'features[{index}]')} AS scaled_{name}"
    for index, name in enumerate(FEATURE_VALUES, start=1)
)

STANDARDIZED_FEATURES = f"""
SELECT trade_id, symbol, in_training, {_SCALED_COLUMNS}
FROM (SELECT *, trade_id IN (SELECT trade_id FROM ({TRAINING_SET})) AS in_training
      FROM {with_features("trades", OLDEST_FIRST)})
WINDOW by_symbol AS (PARTITION BY symbol)
QUALIFY bool_or(in_training) OVER by_symbol"""

CLIPPED_BASELINES = """
WITH RECURSIVE measured AS (
    SELECT symbol, unnest(['price', 'volume']) AS measure_name, unnest([price::DOUBLE, volume::DOUBLE]) AS x
    FROM trades
), passes AS (
    SELECT symbol, measure_name, count(*) AS n_total, 0 AS rounds, count(*) AS n_kept,
           avg(x) AS kept_mean, stddev_samp(x) AS kept_std, min(x) AS kept_min, max(x) AS kept_max
    FROM measured GROUP BY symbol, measure_name HAVING count(*) >= 20
    UNION ALL
    SELECT symbol, measure_name, n_total, rounds + 1, count(*), avg(x), stddev_samp(x), min(x), max(x)
    FROM passes JOIN measured USING (symbol, measure_name)
    WHERE kept_min < kept_max AND x BETWEEN kept_min AND kept_max AND abs(x - kept_mean) <= 3 * kept_std
    GROUP BY symbol, measure_name, n_total, rounds, n_kept HAVING count(*) < n_kept
)
SELECT * FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, measure_name)"""

WALK_FORWARD_ZSCORES = f"""
WITH dated AS (SELECT *, {utc_day("trade_ts")} AS trade_day FROM trades),
training AS (
    SELECT d.symbol, d.trade_day, price, volume
    FROM (SELECT DISTINCT symbol, trade_day FROM dated) d
    JOIN dated t ON t.symbol = d.symbol AND t.trade_day < d.trade_day
    QUALIFY row_number() OVER (PARTITION BY d.symbol, d.trade_day ORDER BY {NEWEST_FIRST}) <= 1000
), baselines AS (
    SELECT symbol, trade_day, {BASELINE_MEASURES} FROM training GROUP BY symbol, trade_day HAVING count(*) >= 20
)
SELECT baselines.*, count(*) AS trade_count,
       count(*) FILTER {PRICE_DEVIATES} AS price_flags, count(*) FILTER {VOLUME_DEVIATES} AS volume_flags
FROM baselines JOIN dated USING (symbol, trade_day) GROUP BY ALL"""

MODEL_STORE_ROUND_TRIP = """
WITH nodes AS (
    SELECT symbol, unnest(tree.left_child) AS left_child, unnest(tree.split_value) AS split
    FROM (SELECT symbol, unnest(trees) AS tree FROM symbol_models)
)
SELECT symbol, n_train, contamination, sample_size, threshold, price_mean, price_std, volume_mean, volume_std,
       feature_mean, feature_scale, len(trees)::INTEGER AS n_trees, node_count, leaf_count, split_sum
FROM symbol_models JOIN (
    SELECT symbol, count(*) AS node_count, count(*) FILTER (left_child = -1) AS leaf_count,
           sum(CASE WHEN left_child = -1 THEN 0 ELSE abs(split) END) AS split_sum
    FROM nodes GROUP BY symbol
) USING (symbol)"""

MODEL_COVERAGE = """
SELECT symbol, row_number() OVER (ORDER BY symbol)::INTEGER AS row_no, count(trade_id) AS trade_count, n_train,
       CASE WHEN n_train IS NULL THEN CASE WHEN trade_count >= 20 THEN 'trainable' ELSE 'too_few' END
            WHEN trade_count > 0 THEN 'modelled' ELSE 'unused' END AS status
FROM (SELECT symbol, trade_id, n_train FROM trades FULL JOIN symbol_models USING (symbol)) GROUP BY symbol, n_train"""

MODEL_DRIFT = f"""
SELECT symbol, {utc_day("trade_ts")} AS trade_day, count(*) AS trade_count,
       {MEAN_PRICE} AS day_price_mean, avg(volume) AS day_volume_mean,
       (day_price_mean - first(price_mean)) / nullif(first(price_std), 0) AS price_shift,
       (day_volume_mean - first(volume_mean)) / nullif(first(volume_std), 0) AS volume_shift,
       count(*) FILTER ({PRICE_DEVIATES} OR {VOLUME_DEVIATES}) AS flagged_trades,
       4 * flagged_trades > trade_count AS is_stale
FROM trades JOIN symbol_models USING (symbol) GROUP BY 1, 2"""

RECALIBRATE_THRESHOLDS = f"""
WITH history AS (
    SELECT symbol, count(score) AS scored_trades, m.threshold AS old_threshold,
           count(*) FILTER (score < m.threshold) AS old_flagged, list(score ORDER BY score) AS scores,
           contamination * (count(score) - 1) AS place
    FROM symbol_models m LEFT JOIN {with_scores("trades", OLDEST_FIRST)} USING (symbol)
    GROUP BY symbol, m.threshold, contamination
)
SELECT symbol, scored_trades, old_threshold, old_flagged,
       CASE WHEN scored_trades < 20 THEN old_threshold
            ELSE below + (place - floor(place)) * (above - below) END AS new_threshold
FROM (SELECT *, scores[floor(place)::BIGINT + 1] AS below, scores[ceil(place)::BIGINT + 1] AS above FROM history)"""
