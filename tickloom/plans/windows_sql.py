"""DuckDB reference queries for :mod:`tickloom.plans.windows`."""

from tickloom.plans.shared_sql import (
    ARRIVAL_ORDER,
    COMPLETE_FEED,
    VALID_MESSAGES,
    deduplicate_trades,
    rounded_mean,
)

_MINUTE_START = "time_bucket(INTERVAL 1 MINUTE, trade_ts)"
_MEASURES = "avg_price, min_price, max_price, total_volume, trade_count, total_value"
_STORED_MINUTE_METRICS = (
    "(SELECT * FROM stock_metrics WHERE window_end = window_start + INTERVAL 1 MINUTE)"
)
_OPEN_WINDOW_START = (
    f"max({_MINUTE_START}) OVER (PARTITION BY partition_id ORDER BY msg_offset)"
)
_SLIDING_START = f"{_MINUTE_START} - to_minutes(unnest(range(5)))"


def _metrics(
    relation: str, window_start_expr: str = _MINUTE_START, window_minutes: int = 1
) -> str:
    return f"""
    SELECT window_start, window_start + INTERVAL {window_minutes} MINUTE AS window_end, symbol,
           {rounded_mean("sum(price)", "count(*)")} AS avg_price, min(price) AS min_price, max(price) AS max_price,
           sum(volume)::BIGINT AS total_volume, count(*)::INTEGER AS trade_count,
           sum(total_value)::DECIMAL(20,2) AS total_value
    FROM (SELECT *, {window_start_expr} AS window_start FROM {relation}) GROUP BY window_start, symbol"""


def _closed_windows_sql(metrics_sql: str) -> str:
    watermark = f"(SELECT max(trade_ts) - INTERVAL 5 SECOND FROM {COMPLETE_FEED})"
    return f"SELECT * FROM ({metrics_sql}) WHERE window_end <= {watermark}"


def _upsert_sql(metrics_sql: str) -> str:
    return f"""
    WITH fresh AS ({metrics_sql})
    SELECT * FROM fresh
    UNION ALL
    SELECT window_start, window_end, symbol, {_MEASURES}
    FROM stock_metrics ANTI JOIN fresh USING (window_start, window_end, symbol)"""


TUMBLING_METRICS = _metrics("trades")

SLIDING_METRICS = _metrics("trades", _SLIDING_START, 5)

WINDOW_TOTALS = f"""
SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS total_trades, count(DISTINCT symbol) AS symbol_count
FROM trades GROUP BY ALL"""

BACKFILL_WINDOW_METRICS = f"""
SELECT merged.*, CASE WHEN row_id IS NULL THEN 'inserted' WHEN is_fresh THEN 'replaced' ELSE 'kept' END AS outcome,
       row_id AS stored_row_id
FROM ({_upsert_sql(TUMBLING_METRICS)}) merged
LEFT JOIN stock_metrics USING (window_start, window_end, symbol)
LEFT JOIN (SELECT *, true AS is_fresh FROM ({TUMBLING_METRICS})) USING (window_start, window_end, symbol)"""

METRICS_RECONCILIATION = f"""
SELECT window_start, symbol,
       CASE WHEN s.row_id IS NULL THEN 'missing'
            WHEN a.trade_count IS NULL THEN 'orphan'
            WHEN {" AND ".join(f"s.{name} = a.{name}" for name in _MEASURES.split(", "))} THEN 'equal'
            ELSE 'differs' END AS status,
       s.trade_count::BIGINT AS stored_count, a.trade_count::BIGINT AS actual_count,
       s.total_volume - a.total_volume AS volume_gap, (s.total_value - a.total_value)::DECIMAL(26,2) AS value_gap
FROM {_STORED_MINUTE_METRICS} s FULL JOIN ({TUMBLING_METRICS}) a USING (window_start, symbol)"""

METRICS_OUTAGES = f"""
WITH uncovered AS (
    SELECT {_MINUTE_START} AS start, symbol FROM trades WHERE {_MINUTE_START} NOT IN (SELECT window_start FROM {_STORED_MINUTE_METRICS})
)
SELECT min(start) AS outage_start, max(start) + INTERVAL 1 MINUTE AS outage_end,
       count(DISTINCT start) AS minute_count, count(*) AS trade_count, count(DISTINCT symbol) AS symbol_count
FROM (SELECT *, start - to_minutes(dense_rank() OVER (ORDER BY start)) AS run FROM uncovered) GROUP BY run"""

METRICS_ROLLUP = f"""
SELECT grain, date_trunc(grain, window_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period_start, symbol,
       count(*) AS window_count, sum(m.trade_count)::BIGINT AS trade_count,
       {rounded_mean("sum(m.avg_price::DECIMAL(21,2) * m.trade_count)", "sum(m.trade_count)")} AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price,
       sum(total_volume)::BIGINT AS total_volume, sum(total_value)::DECIMAL(30,2) AS total_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {_STORED_MINUTE_METRICS}
      WHERE trade_count > 0 AND {" AND ".join(f"{name} IS NOT NULL" for name in _MEASURES.split(", "))}) m
GROUP BY 1, 2, 3"""

ARRIVAL_ORDER_METRICS = _metrics(COMPLETE_FEED, _OPEN_WINDOW_START)

_FEED_WITH_STREAM_TIME = f"""(
SELECT *, {_MINUTE_START} AS own_start, {_MINUTE_START} + INTERVAL 1 MINUTE AS window_end, {_OPEN_WINDOW_START} AS open_start,
       max(trade_ts) OVER (ORDER BY {ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
FROM {COMPLETE_FEED})"""

LATE_TRADES = f"""
SELECT partition_id, msg_offset, trade_id, symbol, trade_ts, volume, window_end, stream_time
FROM {_FEED_WITH_STREAM_TIME} WHERE window_end <= stream_time - INTERVAL 5 SECOND"""

LATE_POLICY_COMPARISON = f"""
SELECT window_start, symbol, count(*) FILTER (kind <> 'open') AS true_count,
       count(*) FILTER (kind = 'on time') AS on_time_count, count(*) FILTER (kind = 'open') AS open_window_count
FROM (SELECT own_start AS window_start, symbol,
             CASE WHEN window_end <= stream_time - INTERVAL 5 SECOND THEN 'late' ELSE 'on time' END AS kind
      FROM {_FEED_WITH_STREAM_TIME}
      UNION ALL
      SELECT open_start, symbol, 'open' FROM {_FEED_WITH_STREAM_TIME})
GROUP BY ALL"""

LATENESS_ALLOWANCE_SWEEP = f"""
SELECT allowance_seconds, (SELECT count(*) FROM {COMPLETE_FEED}) AS all_trades, count(symbol) AS dropped_trades,
       coalesce(sum(volume), 0)::BIGINT AS dropped_volume,
       count(DISTINCT (own_start, symbol)) FILTER (symbol IS NOT NULL) AS affected_windows
FROM (SELECT unnest([0, 1, 5, 15, 60, 300]) AS allowance_seconds)
LEFT JOIN {_FEED_WITH_STREAM_TIME} ON window_end <= stream_time - to_seconds(allowance_seconds)
GROUP BY allowance_seconds"""

STREAM_TUMBLING_METRICS = _upsert_sql(_closed_windows_sql(_metrics(COMPLETE_FEED)))

STREAM_SLIDING_METRICS = _closed_windows_sql(_metrics(COMPLETE_FEED, _SLIDING_START, 5))

STREAM_UNIQUE_TRADE_METRICS = _metrics(
    deduplicate_trades(f"(SELECT * FROM {COMPLETE_FEED} WHERE trade_id IS NOT NULL)")
)

STREAM_ARRIVAL_ORDER_METRICS = _upsert_sql(_metrics(VALID_MESSAGES, _OPEN_WINDOW_START))

_BEFORE_STOP = "arrived_at < TIMESTAMPTZ '2025-02-14 00:00:03+00'"
_TUMBLING_RESTART_TRADES = f"""(
SELECT * FROM {COMPLETE_FEED}
WHERE {_BEFORE_STOP} OR ({_MINUTE_START} + INTERVAL 1 MINUTE <= (
    SELECT max(trade_ts) - INTERVAL 5 SECOND FROM {COMPLETE_FEED} WHERE {_BEFORE_STOP})) IS NOT TRUE)"""

STREAM_TUMBLING_RESTART = _closed_windows_sql(_metrics(_TUMBLING_RESTART_TRADES))

STREAM_LIVE_METRICS = _metrics(_TUMBLING_RESTART_TRADES)

_SLIDING_RESTART_TRADES = f"""(
SELECT * FROM (SELECT *, {_SLIDING_START} AS own_start FROM {COMPLETE_FEED})
WHERE {_BEFORE_STOP} OR (own_start + INTERVAL 5 MINUTE <= (
    SELECT max(trade_ts) - INTERVAL 5 SECOND FROM {COMPLETE_FEED} WHERE {_BEFORE_STOP})) IS NOT TRUE)"""

STREAM_SLIDING_RESTART = _closed_windows_sql(
    _metrics(_SLIDING_RESTART_TRADES, "own_start", 5)
)
