"""DuckDB reference queries for :mod:`tickloom.plans.reports`. Approximate aggregates have no exact SQL equivalent."""

from tickloom.plans.shared_sql import (
    COMPLETE_FEED,
    MEAN_PRICE,
    MERGED_HISTORY,
    NEWEST_FIRST,
    OLDEST_FIRST,
    SUMMARY_MEASURES,
    TRADE_FIELDS,
    deduplicate_trades,
    latest_trades,
    top_n_per_symbol,
)

_REPORT_TIME = "TIMESTAMPTZ '2025-02-12 23:30:00+00'"
_LOOKBACKS = "(SELECT unnest([0, 1, 3, 6, 12, 24]) AS lookback_hours)"
_IN_LOOKBACK = (
    f"lookback_hours = 0 OR trade_ts > {_REPORT_TIME} - to_hours(lookback_hours)"
)
_ORDER_BY_VALUE = "sum(total_value) DESC, symbol"


def _dashboard_panels_sql(relation: str) -> str:
    measures = f"count(DISTINCT symbol) AS active_symbols, {SUMMARY_MEASURES}"
    return f"""
    WITH history AS (SELECT * FROM {relation})
    SELECT 'overall' AS panel, 'all' AS item, 1::BIGINT AS row_no, {measures} FROM history
    UNION ALL
    SELECT 'summary', symbol, row_number() OVER (ORDER BY {_ORDER_BY_VALUE}), {measures} FROM history GROUP BY symbol
    UNION ALL
    SELECT 'series', trade_id, row_number() OVER (ORDER BY {OLDEST_FIRST}), {measures} FROM history
    WHERE symbol = (SELECT symbol FROM history GROUP BY symbol ORDER BY {_ORDER_BY_VALUE} LIMIT 1)
    GROUP BY trade_id, trade_ts
    UNION ALL
    SELECT 'recent', trade_id, row_no, {measures} FROM {latest_trades("history", 100)} GROUP BY trade_id, row_no"""


def _format_amount_sql(amount: str) -> str:
    """Build SQL that formats an exact decimal amount with thousands separators and two decimal places."""
    digits = f"format('{{:,}}', trunc(abs({amount}))::HUGEINT) || right({amount}::VARCHAR, 3)"
    return f"CASE WHEN {amount} < 0 THEN '-' ELSE '' END || {digits}"


DASHBOARD_REFRESH = _dashboard_panels_sql("trades")

SYMBOL_SUMMARY = f"""
SELECT symbol, {SUMMARY_MEASURES}, row_number() OVER (ORDER BY {_ORDER_BY_VALUE})::INTEGER AS value_rank
FROM trades GROUP BY symbol"""

_OVERALL_MEASURES = f"""
count(trade_id) AS total_trades, sum(volume)::BIGINT AS total_volume, sum(total_value)::DECIMAL(25,2) AS total_value,
{MEAN_PRICE} AS avg_price, count(DISTINCT symbol) AS active_symbols,
sum(CASE WHEN is_anomaly THEN 1 WHEN trade_id IS NOT NULL THEN 0 END)::BIGINT AS anomaly_count,
max(trade_ts) AS last_update"""

OVERALL_METRICS = f"SELECT {_OVERALL_MEASURES} FROM trades"

SYMBOL_SUMMARY_BY_LOOKBACK = f"""
SELECT lookback_hours, symbol, {SUMMARY_MEASURES},
       row_number() OVER (PARTITION BY lookback_hours ORDER BY {_ORDER_BY_VALUE})::INTEGER AS value_rank
FROM {_LOOKBACKS} JOIN trades ON {_IN_LOOKBACK} GROUP BY lookback_hours, symbol"""

OVERALL_METRICS_BY_LOOKBACK = f"""
SELECT lookback_hours, {_OVERALL_MEASURES} FROM {_LOOKBACKS} LEFT JOIN trades ON {_IN_LOOKBACK} GROUP BY lookback_hours"""

VOLUME_SHARE = """
SELECT symbol, sum(volume)::BIGINT AS total_volume, sum(total_value)::DECIMAL(25,2) AS total_value,
       sum(volume) / nullif((SELECT sum(volume) FROM trades), 0) AS volume_share,
       sum(total_value)::DOUBLE / nullif((SELECT sum(total_value)::DOUBLE FROM trades), 0) AS value_share
FROM trades GROUP BY symbol"""

SUMMARY_DISPLAY = f"""
SELECT symbol, format('${{:.2f}}', avg_price) AS avg_text, '$' || min_price AS min_text, '$' || max_price AS max_text,
       format('{{:,}}', total_volume) AS volume_text, '$' || {_format_amount_sql("total_value")} AS value_text,
       format('{{:,}}', sum(trade_count) OVER ()) AS all_trades_text,
       format('{{:,}}', sum(total_volume) OVER ()) AS all_volume_text,
       CASE WHEN sum(total_value) OVER () < 0 THEN '$-' ELSE '$' END
           || format('{{:,}}', round_even(abs(sum(total_value) OVER ())::DOUBLE, 0)::HUGEINT) AS all_value_text
FROM ({SYMBOL_SUMMARY})"""

INCREMENTAL_SYMBOL_SUMMARY = f"""
WITH loaded AS (SELECT *, (coalesce(created_at, trade_ts) AT TIME ZONE 'UTC')::DATE AS own_day FROM trades)
SELECT load_day, symbol, {SUMMARY_MEASURES}
FROM (SELECT DISTINCT own_day AS load_day FROM loaded) JOIN loaded ON own_day <= load_day
GROUP BY load_day, symbol"""

SYMBOL_SERIES = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY {OLDEST_FIRST}) AS point_no,
       trade_id, trade_ts, price, volume, is_anomaly, is_anomaly IS TRUE AS highlighted
FROM trades WHERE trade_ts > {_REPORT_TIME} - INTERVAL 24 HOUR"""

PRICE_BARS = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_ts) AS bar_start,
       first(price ORDER BY {OLDEST_FIRST}) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY {OLDEST_FIRST}) AS close_price, sum(volume)::BIGINT AS total_volume,
       count(*) AS trade_count, count(*) FILTER (is_anomaly) AS anomaly_count
FROM trades GROUP BY ALL"""

RECENT_TRADES = f"SELECT * FROM {latest_trades('trades', 100)}"

_BUSIEST_SYMBOL_TRADES = """(
SELECT * FROM trades
WHERE symbol = (SELECT symbol FROM trades GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1))"""

RECENT_SYMBOL_TRADES = f"SELECT * FROM {latest_trades(_BUSIEST_SYMBOL_TRADES, 100)}"

RECENT_TRADES_PER_SYMBOL = f"SELECT row_no, {TRADE_FIELDS} FROM {top_n_per_symbol('trades', NEWEST_FIRST, 100)}"

RECENT_TRADES_DISPLAY = f"""
SELECT row_no, trade_id, trade_ts, symbol, trade_type, '$' || price AS price_text,
       format('{{:,}}', volume) AS volume_text, '$' || {_format_amount_sql("total_value")} AS value_text,
       CASE WHEN is_anomaly THEN '⚠️ Yes' ELSE 'No' END AS anomaly_text
FROM {latest_trades("trades", 500)}"""

RECENT_LABELLED_TRADES = f"""
SELECT * FROM (SELECT unnest([50, 100, 200, 500]) AS row_limit) JOIN {latest_trades("trades", 500)} ON row_no <= row_limit
WHERE is_anomaly"""

STREAM_SYMBOL_SUMMARY = f"""
SELECT symbol, {SUMMARY_MEASURES}, sum(count(*)) OVER ()::BIGINT AS all_trades, count(*) OVER () AS active_symbols
FROM {MERGED_HISTORY} GROUP BY symbol"""

_STORABLE_FEED = f"(SELECT * FROM {COMPLETE_FEED} WHERE trade_id IS NOT NULL AND trade_type IS NOT NULL)"

STREAM_RECENT_TRADES = (
    f"SELECT * FROM {latest_trades(deduplicate_trades(_STORABLE_FEED), 100)}"
)

LIVE_DASHBOARD_LOOP = _dashboard_panels_sql(MERGED_HISTORY)
