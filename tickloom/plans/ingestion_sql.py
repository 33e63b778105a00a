"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.ingestion`."""

from tickloom.plans.shared_sql import (
    ARRIVAL_ORDER,
    DEDUPLICATED_MESSAGES,
    MERGED_HISTORY,
    TRADE_FIELDS,
    VALID_MESSAGES,
    VALIDATED_MESSAGES,
    deduplicate_trades,
    rounded_mean,
    utc_day,
)

_COMMITTED_OFFSETS = """(
SELECT group_name, partition_id, next_offset FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY group_name, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1)"""

DECODE_TRADE_MESSAGES = f"SELECT DISTINCT * FROM {VALID_MESSAGES}"

REJECTED_MESSAGES = f"""
SELECT DISTINCT partition_id, msg_offset, payload, reject_reason
FROM {VALIDATED_MESSAGES} WHERE reject_reason IS NOT NULL"""

APPEND_NEW_TRADES = f"SELECT * FROM {MERGED_HISTORY}"

CREATE_TRADE_STORE = f"""
SELECT table_name, {utc_day("ts")} AS data_day, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       sum(volume)::BIGINT AS total_volume, sum(total_value)::DECIMAL(30,2) AS total_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'trades' AS table_name, trade_ts AS ts, symbol, volume, total_value FROM trades
      UNION ALL
      SELECT 'stock_metrics', window_start, symbol, total_volume, total_value FROM stock_metrics)
GROUP BY ALL"""

TRADE_DATA_CHECK = """
SELECT symbol, count(*) AS trade_count, (SELECT count(*) FROM trades) AS all_trades,
       row_number() OVER (ORDER BY count(*) DESC, symbol)::INTEGER AS count_rank
FROM trades GROUP BY symbol"""

DISTINCT_SYMBOLS = "SELECT DISTINCT symbol FROM trades"

TOTAL_VALUE_AUDIT = """
SELECT trade_id, symbol, price, volume, total_value,
       (price::DECIMAL(21,2) * volume)::DECIMAL(21,2) AS expected_value,
       (total_value - expected_value)::DECIMAL(22,2) AS difference
FROM trades WHERE difference <> 0"""

CONSUMER_GROUP_LAG = f"""
WITH partitions AS (SELECT partition_id FROM consumer_commits UNION SELECT partition_id FROM trade_messages),
pairs AS (
    SELECT group_name, unnest((SELECT list(partition_id) FROM partitions)) AS partition_id
    FROM (SELECT DISTINCT group_name FROM consumer_commits)
), places AS (SELECT * FROM pairs LEFT JOIN {_COMMITTED_OFFSETS} USING (group_name, partition_id))
SELECT p.*, count(DISTINCT msg_offset) AS pending_messages, min(arrived_at) AS oldest_pending
FROM places p LEFT JOIN trade_messages m ON m.partition_id = p.partition_id AND msg_offset >= next_offset
GROUP BY ALL"""

INGEST_PROGRESS_MARKS = f"""
SELECT row_number() OVER so_far AS accepted,
       sum(CASE WHEN is_anomaly THEN 1 ELSE 0 END) OVER so_far::BIGINT AS labelled_anomalies, trade_id, arrived_at
FROM {VALID_MESSAGES}
WINDOW so_far AS (ORDER BY {ARRIVAL_ORDER} ROWS UNBOUNDED PRECEDING)
QUALIFY accepted % 100 = 0 OR accepted = count(*) OVER ()"""

REPEATED_TRADE_IDS = f"""
SELECT trade_id, count(*) AS message_count, count(DISTINCT ({TRADE_FIELDS})) AS version_count,
       count(DISTINCT partition_id) AS partition_count,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM ({DECODE_TRADE_MESSAGES}) GROUP BY trade_id HAVING count(*) > 1"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN sent.{name} IS DISTINCT FROM trades.{name} THEN '{name}' END"
    for name in TRADE_FIELDS.split(", ")[1:]
)

TOPIC_STORE_RECONCILIATION = f"""
SELECT trade_id, partition_id, msg_offset,
       CASE WHEN row_id IS NULL THEN 'missing' WHEN differences = '' THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN status = 'differs' THEN differences END AS differing_columns
FROM (SELECT trade_id, partition_id, msg_offset, row_id, concat_ws(',', {_DIFFERENCES}) AS differences
      FROM {DEDUPLICATED_MESSAGES} sent LEFT JOIN trades USING (trade_id))"""

STREAM_INGEST_TRADES = f"SELECT {TRADE_FIELDS} FROM {DEDUPLICATED_MESSAGES}"

STREAM_INGEST_COUNTERS = f"""
SELECT count(*) AS rows_read, count(*) FILTER (reject_reason IS NULL) AS accepted,
       count(*) FILTER (reject_reason IS NULL AND is_anomaly) AS labelled_anomalies, count(reject_reason) AS rejected
FROM {VALIDATED_MESSAGES}"""

_UNREAD_MESSAGES = f"""(
SELECT * FROM {VALID_MESSAGES} JOIN {_COMMITTED_OFFSETS} USING (partition_id)
WHERE group_name = 'store' AND msg_offset >= next_offset)"""

INGEST_RESUME_FROM_COMMITS = f"""
SELECT {TRADE_FIELDS}, partition_id, msg_offset
FROM {deduplicate_trades(_UNREAD_MESSAGES)} ANTI JOIN trades USING (trade_id)"""

_MESSAGES_AFTER_SUBSCRIBING = f"""(
SELECT * FROM {VALID_MESSAGES} LEFT JOIN (
    SELECT partition_id, max(msg_offset) AS last_skipped FROM trade_messages
    WHERE arrived_at < TIMESTAMPTZ '2025-02-13 00:00:00+00' GROUP BY partition_id
) USING (partition_id)
WHERE last_skipped IS NULL OR msg_offset > last_skipped)"""

LIVE_TOPIC_TAIL = f"SELECT {TRADE_FIELDS}, partition_id, msg_offset FROM {deduplicate_trades(_MESSAGES_AFTER_SUBSCRIBING)}"

STREAM_TOPIC_FAN_OUT = f"""
SELECT symbol, count(*) FILTER (is_first) AS stored_trades,
       coalesce(sum(volume) FILTER (is_first), 0)::BIGINT AS stored_volume,
       count(DISTINCT time_bucket(INTERVAL 1 MINUTE, trade_ts)) AS metric_windows, count(*) AS metric_trades,
       sum(volume)::BIGINT AS metric_volume, count(*) FILTER (volume > 50000) AS alert_count
FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {ARRIVAL_ORDER}) = 1 AS is_first
      FROM {VALID_MESSAGES})
GROUP BY symbol"""

_NULL_COLUMN = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in TRADE_FIELDS.split(", ")[:-1]
)

ENFORCE_TRADE_CONSTRAINTS = f"""
WITH offered AS (SELECT *, CASE {_NULL_COLUMN} END AS null_column FROM trade_feed),
     added AS (SELECT * FROM {deduplicate_trades("(SELECT * FROM offered WHERE null_column IS NULL)")}
               ANTI JOIN trades USING (trade_id)),
     stored AS (SELECT {TRADE_FIELDS} FROM trades UNION ALL SELECT {TRADE_FIELDS} FROM added)
SELECT partition_id, msg_offset, o.trade_id,
       CASE WHEN o.null_column IS NOT NULL THEN 'refused' WHEN a.trade_id IS NULL THEN 'ignored' ELSE 'inserted'
       END AS outcome, o.null_column, s.trade_ts AS stored_ts, s.price AS stored_price, s.is_anomaly AS stored_label
FROM offered o LEFT JOIN added a USING (partition_id, msg_offset) LEFT JOIN stored s ON s.trade_id = o.trade_id"""

COMPACT_TRADE_STORE = f"""
WITH fresh AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, trade_ts) AS window_start, symbol, count(*) AS trade_count,
           sum(volume) AS total_volume, sum(total_value) AS total_value,
           {rounded_mean("sum(price)", "count(*)")} AS avg_price
    FROM {VALID_MESSAGES} GROUP BY 1, 2
), untouched AS (
    SELECT window_start, symbol, trade_count, total_volume, total_value, avg_price FROM stock_metrics
    ANTI JOIN (SELECT *, window_start + INTERVAL 1 MINUTE AS window_end FROM fresh)
    USING (window_start, window_end, symbol)
)
SELECT table_name, {utc_day("window_start")} AS data_day, symbol, count(*) AS row_count,
       sum(trade_count)::BIGINT AS trade_count, sum(total_volume)::BIGINT AS total_volume,
       sum(total_value)::DECIMAL(30,2) AS total_value, sum(avg_price)::DECIMAL(30,2) AS price_sum
FROM (SELECT 'stock_metrics' AS table_name, * FROM (FROM fresh UNION ALL FROM untouched)
      UNION ALL SELECT 'trades', trade_ts, symbol, 1, volume, total_value, price FROM {MERGED_HISTORY})
GROUP BY 1, 2, 3"""
