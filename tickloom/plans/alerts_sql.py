"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.alerts`."""

from tickloom.plans.shared_sql import COMPLETE_FEED, rounded_mean

_ALERT_FIELDS = "trade_ts, symbol, price, volume, 'High Volume' AS reason"

HIGH_VOLUME_ALERTS = f"SELECT {_ALERT_FIELDS} FROM trades WHERE volume > 50000"

ALERT_BURSTS = """
WITH alerts AS (
    SELECT *, trade_ts > lag(trade_ts) OVER (PARTITION BY symbol ORDER BY trade_ts) + INTERVAL 5 MINUTE AS is_start
    FROM trades WHERE volume > 50000
)
SELECT symbol, min(trade_ts) AS first_alert, max(trade_ts) AS last_alert, count(*) AS alert_count,
       sum(volume)::BIGINT AS total_volume, sum(total_value)::DECIMAL(25,2) AS total_value, max(volume) AS peak_volume
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY symbol ORDER BY trade_ts) AS burst FROM alerts)
GROUP BY symbol, burst"""

ALERT_PRICE_CONTEXT = """
SELECT a.trade_id, a.symbol, a.trade_ts, a.price, a.volume,
       count(*) FILTER (t.trade_ts < a.trade_ts) AS trades_before,
       avg(t.price) FILTER (t.trade_ts < a.trade_ts) AS mean_price_before,
       count(*) FILTER (t.trade_ts > a.trade_ts) AS trades_after,
       avg(t.price) FILTER (t.trade_ts > a.trade_ts) AS mean_price_after
FROM trades a JOIN trades t
  ON t.symbol = a.symbol AND t.trade_ts BETWEEN a.trade_ts - INTERVAL 5 MINUTE AND a.trade_ts + INTERVAL 5 MINUTE
WHERE a.volume > 50000 GROUP BY ALL"""

PRICE_BAND_BREACHES = """
SELECT symbol, base_price, count(price) AS trade_count,
       count(*) FILTER (price > 1.3 * base_price) AS above_band,
       count(*) FILTER (price < 0.7 * base_price) AS below_band,
       min(trade_ts) FILTER (price NOT BETWEEN 0.7 * base_price AND 1.3 * base_price) AS first_breach,
       max(trade_ts) FILTER (price NOT BETWEEN 0.7 * base_price AND 1.3 * base_price) AS last_breach
FROM tracked_stocks LEFT JOIN trades USING (symbol) GROUP BY symbol, base_price"""

STREAM_HIGH_VOLUME_ALERTS = (
    f"SELECT {_ALERT_FIELDS} FROM trade_feed WHERE volume > 50000"
)

STREAM_ALERTS_WITH_METRICS = f"""
WITH feed AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, trade_ts) AS window_start FROM {COMPLETE_FEED}),
windows AS (
    SELECT window_start, symbol, count(*) AS window_trades, sum(volume)::BIGINT AS window_volume,
           {rounded_mean("sum(price)", "count(*)")} AS window_avg_price
    FROM feed GROUP BY window_start, symbol
)
SELECT partition_id, msg_offset, symbol, trade_ts, price, volume, window_start, window_trades, window_volume,
       window_avg_price, volume / nullif(window_volume, 0) AS volume_share
FROM feed JOIN windows USING (window_start, symbol)
WHERE volume > 50000 AND window_start + INTERVAL 1 MINUTE <= (SELECT max(trade_ts) - INTERVAL 5 SECOND FROM feed)"""
