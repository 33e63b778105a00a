"""Shared SQL fragments for the DuckDB reference queries, written for readability rather than scalability."""

TRADE_FIELDS = (
    "trade_id, trade_ts, symbol, price, volume, trade_type, total_value, is_anomaly"
)
ARRIVAL_ORDER = "arrived_at, partition_id, msg_offset"
OLDEST_FIRST = "trade_ts, trade_id"
NEWEST_FIRST = "trade_ts DESC, trade_id DESC"

VALIDATED_MESSAGES = r"""(
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM trade_messages
), fields AS (
    SELECT *,
           [json_type(doc, '$.trade_id'), json_type(doc, '$.timestamp'),
            json_type(doc, '$.symbol'), json_type(doc, '$.trade_type')] AS text_types,
           [json_type(doc, '$.price'), json_type(doc, '$.volume'), json_type(doc, '$.total_value')] AS number_types,
           json_type(doc, '$.is_anomaly') AS label_type,
           doc->>'$.trade_id' AS trade_id,
           CASE WHEN regexp_full_match(doc->>'$.timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN try_cast(doc->>'$.timestamp' AS TIMESTAMP) AT TIME ZONE 'UTC' END AS trade_ts,
           doc->>'$.symbol' AS symbol,
           try_cast(doc->>'$.price' AS DECIMAL(10,2)) AS price,
           try_cast(doc->>'$.volume' AS INTEGER) AS volume,
           doc->>'$.trade_type' AS trade_type,
           try_cast(doc->>'$.total_value' AS DECIMAL(15,2)) AS total_value,
           CASE WHEN label_type IS NULL THEN false ELSE try_cast(doc->>'$.is_anomaly' AS BOOLEAN) END AS is_anomaly
    FROM documents
)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN len([t FOR t IN text_types || number_types IF t <> 'NULL']) < 7 THEN 'missing_field'
    WHEN NOT list_has_all(['VARCHAR'], text_types)
      OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], number_types)
      OR NOT regexp_full_match(doc->>'$.volume', '-?\d+')
      OR label_type NOT IN ('BOOLEAN', 'NULL') THEN 'bad_type'
    WHEN trade_ts IS NULL THEN 'bad_time'
    WHEN length(trade_id) > 255 OR length(symbol) > 10 OR length(trade_type) > 10 THEN 'too_long'
    WHEN price IS NULL OR volume IS NULL OR total_value IS NULL THEN 'overflow'
END AS reject_reason
FROM fields)"""

VALID_MESSAGES = f"""(
SELECT partition_id, msg_offset, arrived_at, {TRADE_FIELDS} FROM {VALIDATED_MESSAGES} WHERE reject_reason IS NULL)"""

COMPLETE_FEED = """(
SELECT * FROM trade_feed
WHERE trade_ts IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL
  AND volume IS NOT NULL AND total_value IS NOT NULL)"""

MEAN_PRICE = "(sum(price) * 100)::HUGEINT::DOUBLE / (100 * count(price))"

SUMMARY_MEASURES = f"""
count(*) AS trade_count, {MEAN_PRICE} AS avg_price, min(price) AS min_price, max(price) AS max_price,
sum(volume)::BIGINT AS total_volume, sum(total_value)::DECIMAL(25,2) AS total_value,
sum(CASE WHEN is_anomaly THEN 1 ELSE 0 END)::BIGINT AS anomaly_count, max(trade_ts) AS last_trade"""

BASELINE_MEASURES = f"""
count(*)::INTEGER AS n_train, {MEAN_PRICE} AS price_mean,
CASE WHEN min(price) = max(price) THEN 0 ELSE stddev_samp(price) END AS price_std, avg(volume) AS volume_mean,
CASE WHEN min(volume) = max(volume) THEN 0 ELSE stddev_samp(volume) END AS volume_std"""

PRICE_DEVIATES = "(abs(price::DOUBLE - price_mean) > 3 * price_std)"
VOLUME_DEVIATES = "(abs(volume - volume_mean) > 3 * volume_std)"

Z_SCORES = ", ".join(
    f"""CASE WHEN {name}_std > 0 THEN abs({name}::DOUBLE - {name}_mean) / {name}_std
             WHEN {name}::DOUBLE <> {name}_mean THEN 'infinity'::DOUBLE END AS {name}_z"""
    for name in ("price", "volume")
)
Z_TESTS = (
    "CASE WHEN price_z > 3 THEN 'price' END, CASE WHEN volume_z > 3 THEN 'volume' END"
)

FEATURE_VALUES = {
    "price": "price",
    "volume": "volume",
    "total_value": "total_value",
    "price_change": "price::DOUBLE / nullif(lag(price) OVER series, 0)::DOUBLE - 1",
    "price_volatility": "stddev_samp((price * 100)::BIGINT) OVER last_10 / 100",
    "volume_change": "volume / nullif(lag(volume) OVER series, 0) - 1",
    "volume_ma": "avg(volume) OVER last_10",
    "volume_ratio": "volume / nullif(avg(volume) OVER last_10, 0)",
    "trade_hour": "hour(trade_ts AT TIME ZONE 'UTC')",
    "trade_minute": "minute(trade_ts AT TIME ZONE 'UTC')",
    "price_ma_5": "avg(price) OVER last_5",
    "price_ma_10": "avg(price) OVER last_10",
    "price_deviation_from_ma": "(price::DOUBLE - avg(price) OVER last_10) / nullif(avg(price) OVER last_10, 0)",
}


def rounded_mean(total: str, count: str) -> str:
    """Build SQL for the mean, rounded half away from zero to cents using integer arithmetic."""
    cents = (
        f"sign({total}) * (((abs({total}) * 200)::HUGEINT + {count}) // (2 * {count}))"
    )
    return f"(({cents})::BIGINT * 0.01)::DECIMAL(10,2)"


def utc_day(timestamp_expr: str) -> str:
    return f"({timestamp_expr} AT TIME ZONE 'UTC')::DATE"


def deduplicate_trades(relation: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {ARRIVAL_ORDER}) = 1)"


def top_n_per_symbol(relation: str, order_by: str, limit: int) -> str:
    """Build a subquery for the first ``limit`` rows per symbol, numbered by ``row_no``."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY symbol ORDER BY {order_by})::INTEGER"
    )
    return f"(SELECT *, {row_number_expr} AS row_no FROM {relation} QUALIFY row_no <= {limit})"


def latest_trades(relation: str, limit: int) -> str:
    """Build a subquery for the ``limit`` most recent trades, numbered by ``row_no``."""
    row_number_expr = f"row_number() OVER (ORDER BY {NEWEST_FIRST})::INTEGER"
    return f"(SELECT {row_number_expr} AS row_no, {TRADE_FIELDS} FROM {relation} QUALIFY row_no <= {limit})"


def with_features(relation: str, order_by: str) -> str:
    """Build a subquery that adds a ``features`` list column to ``relation``."""
    feature_exprs = ", ".join(
        f"coalesce(({expr})::DOUBLE, 0)" for expr in FEATURE_VALUES.values()
    )
    return f"""(
    SELECT *, [{feature_exprs}] AS features FROM {relation}
    WINDOW series AS (PARTITION BY symbol ORDER BY {order_by}),
           last_5 AS (series ROWS 4 PRECEDING), last_10 AS (series ROWS 9 PRECEDING))"""


def _average_path_length(n_samples: str) -> str:
    formula = f"2 * (ln({n_samples} - 1) + 0.5772156649) - 2 * ({n_samples} - 1) / {n_samples}"
    return f"CASE WHEN {n_samples} > 2 THEN {formula} WHEN {n_samples} = 2 THEN 1 ELSE 0 END"


def with_scores(relation: str, order_by: str) -> str:
    """Build a subquery that adds isolation forest scores and model parameters, dropping rows with no model."""
    return f"""(
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT row_number() OVER () AS point, featured.*, sample_size, threshold,
               price_mean, price_std, volume_mean, volume_std,
               [(features[i] - feature_mean[i]) / feature_scale[i] FOR i IN range(1, 14)] AS scaled
        FROM {with_features(relation, order_by)} featured JOIN symbol_models USING (symbol)
    ), nodes AS MATERIALIZED (
        SELECT symbol, tree_no, generate_subscripts(tree.node_size, 1) - 1 AS node,
               unnest(tree.feature_index) AS feature, unnest(tree.split_value) AS split,
               unnest(tree.left_child) AS left_child, unnest(tree.right_child) AS right_child,
               unnest(tree.node_size) AS node_size
        FROM (SELECT *, row_number() OVER () AS tree_no FROM (SELECT symbol, unnest(trees) AS tree FROM symbol_models))
    ), walk AS (
        SELECT point, tree_no, node, 0 AS depth FROM points JOIN nodes USING (symbol) WHERE node = 0
        UNION ALL
        SELECT point, tree_no, CASE WHEN scaled[feature + 1] <= split THEN left_child ELSE right_child END, depth + 1
        FROM walk JOIN nodes USING (tree_no, node) JOIN points USING (point) WHERE left_child <> -1
    ), paths AS (
        SELECT point, avg(depth + {_average_path_length("node_size")}) AS path_length
        FROM walk JOIN nodes USING (tree_no, node) WHERE left_child = -1 GROUP BY point
    )
    SELECT *, -pow(2, -path_length / {_average_path_length("sample_size")}) AS score FROM points JOIN paths USING (point))"""


DEDUPLICATED_MESSAGES = deduplicate_trades(VALID_MESSAGES)

MERGED_HISTORY = f"""(
SELECT {TRADE_FIELDS}, false AS is_new FROM trades
UNION ALL
SELECT {TRADE_FIELDS}, true FROM {DEDUPLICATED_MESSAGES} ANTI JOIN trades USING (trade_id))"""
