"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.detection`. Saved trees are traversed recursively."""

from tickloom.plans.shared_sql import (
    ARRIVAL_ORDER,
    COMPLETE_FEED,
    FEATURE_VALUES,
    MERGED_HISTORY,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PRICE_DEVIATES,
    VOLUME_DEVIATES,
    Z_SCORES,
    Z_TESTS,
    latest_trades,
    top_n_per_symbol,
    with_features,
    with_scores,
)

_FEATURE_COLUMNS = ", ".join(
    f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_VALUES, start=1)
)
_FINDING_FIELDS = (
    "trade_id, trade_ts, symbol, price, volume, score, price_z, volume_z, types"
)
_FINDING_NO = f"row_number() OVER (PARTITION BY symbol ORDER BY {NEWEST_FIRST})::INTEGER AS finding_no"


def _findings_sql(relation: str, order_by: str) -> str:
    return f"""(
    SELECT *, concat_ws(', ', CASE WHEN score < threshold THEN 'pattern' END, {Z_TESTS}) AS types
    FROM (SELECT *, {Z_SCORES} FROM {with_scores(relation, order_by)}) WHERE types <> '')"""


_SCORED_HISTORY = with_scores("trades", OLDEST_FIRST)
_ALL_FINDINGS = _findings_sql("trades", OLDEST_FIRST)

TRADE_FEATURES = f"SELECT trade_id, symbol, trade_ts, {_FEATURE_COLUMNS} FROM {with_features('trades', OLDEST_FIRST)}"

FOREST_SCORES = f"SELECT trade_id, symbol, score, score < threshold AS is_outlier FROM {_SCORED_HISTORY}"

DETECT_ANOMALIES = f"SELECT {_FINDING_FIELDS} FROM {_ALL_FINDINGS}"

UNMODELLED_SYMBOLS = "SELECT symbol FROM trades EXCEPT SELECT symbol FROM symbol_models"

ANOMALY_COUNTS = f"""
SELECT symbol, count(*) AS symbol_findings, sum(count(*)) OVER ()::BIGINT AS all_findings
FROM {_ALL_FINDINGS} GROUP BY symbol"""

ANOMALY_REPORT = f"""
SELECT symbol, {_FINDING_NO}, trade_id, price, volume, price_z, volume_z, types,
       count(*) OVER (PARTITION BY symbol) AS symbol_findings, count(*) OVER () AS all_findings
FROM {_ALL_FINDINGS} QUALIFY finding_no <= 5"""

ANALYZE_RECENT_TRADES = f"SELECT {_FINDING_FIELDS}, {_FINDING_NO} FROM {_findings_sql(latest_trades('trades', 100), NEWEST_FIRST)}"

_BUSIEST_MODELLED_TRADES = """(
SELECT * FROM trades WHERE symbol = (
    SELECT symbol FROM trades SEMI JOIN symbol_models USING (symbol)
    GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1))"""

ANALYZE_SYMBOL_TRADES = f"""
SELECT {_FINDING_FIELDS}, {_FINDING_NO} FROM {_findings_sql(latest_trades(_BUSIEST_MODELLED_TRADES, 100), NEWEST_FIRST)}"""

ANALYZE_EVERY_SYMBOL = f"""
SELECT {_FINDING_FIELDS} FROM {_findings_sql(top_n_per_symbol("trades", NEWEST_FIRST, 100), OLDEST_FIRST)}"""

INGEST_AND_DETECT = f"SELECT {_FINDING_FIELDS} FROM {_findings_sql(MERGED_HISTORY, OLDEST_FIRST)} WHERE is_new"

DETECTOR_LABEL_AGREEMENT = f"""
SELECT symbol, test_name,
       count(*) FILTER (fired AND is_anomaly) AS true_pos, count(*) FILTER (fired AND NOT is_anomaly) AS false_pos,
       count(*) FILTER (NOT fired AND is_anomaly) AS false_neg,
       count(*) FILTER (NOT fired AND NOT is_anomaly) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (SELECT symbol, is_anomaly, unnest(['pattern', 'price', 'volume', 'any', 'high_volume']) AS test_name,
             unnest([score < threshold, {PRICE_DEVIATES}, {VOLUME_DEVIATES},
                     score < threshold OR {PRICE_DEVIATES} OR {VOLUME_DEVIATES}, volume > 50000]) AS fired
      FROM {_SCORED_HISTORY})
GROUP BY symbol, test_name"""

ZSCORE_THRESHOLD_SWEEP = """
WITH tests AS (
    SELECT (halves / 2)::DECIMAL(2,1) AS z_limit, unnest(['price', 'volume', 'either']) AS test_name
    FROM range(2, 13) AS limits(halves)
), modelled AS (SELECT * FROM trades JOIN symbol_models USING (symbol))
SELECT z_limit, test_name, count(trade_id) AS flagged, count(*) FILTER (is_anomaly) AS flagged_labelled,
       (SELECT count(*) FROM modelled WHERE is_anomaly) - count(*) FILTER (is_anomaly) AS missed_labelled
FROM tests LEFT JOIN modelled
  ON test_name <> 'volume' AND abs(price::DOUBLE - price_mean) > z_limit * price_std
  OR test_name <> 'price' AND abs(volume - volume_mean) > z_limit * volume_std
GROUP BY z_limit, test_name"""

SCORING_ORDER_IMPACT = f"""
SELECT f.symbol, count(*) AS trade_count,
       count(*) FILTER (f.score < f.threshold AND b.score < f.threshold) AS both_flagged,
       count(*) FILTER (f.score < f.threshold AND b.score >= f.threshold) AS forward_only,
       count(*) FILTER (f.score >= f.threshold AND b.score < f.threshold) AS backward_only,
       avg(abs(f.score - b.score)) AS mean_score_gap
FROM {_SCORED_HISTORY} f JOIN {with_scores("trades", NEWEST_FIRST)} b USING (trade_id) GROUP BY f.symbol"""

STREAM_ZSCORE_ALERTS = f"""
SELECT partition_id, msg_offset, trade_id, trade_ts, symbol, price, volume, price_z, volume_z,
       concat_ws(', ', {Z_TESTS}) AS types
FROM (SELECT *, {Z_SCORES} FROM trade_feed JOIN symbol_models USING (symbol)) WHERE types <> ''"""

STREAM_TRADE_FEATURES = f"""
SELECT partition_id, msg_offset, symbol, {_FEATURE_COLUMNS} FROM {with_features(COMPLETE_FEED, ARRIVAL_ORDER)}"""

STREAM_DETECT_ANOMALIES = f"""
SELECT partition_id, msg_offset, {_FINDING_FIELDS} FROM {_findings_sql(COMPLETE_FEED, ARRIVAL_ORDER)}"""
