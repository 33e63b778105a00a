"""Schema, unique key and invariant checks for catalog queries whose output cannot be reproduced in SQL."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.support import get_query_sql_params, run_sql
from tickloom.plans.catalog import named_queries


class Expectation(NamedTuple):
    """Expected schema, unique key and invariants of a query result.

    ``holds`` is a SQL query over the dataset and ``result``. It must return at least one row, with every value true.
    """

    columns: str
    key: str
    holds: str


BASELINE_SCHEMA = (
    "price_mean:double,price_std:double,volume_mean:double,volume_std:double"
)
TRAINING_SUBQUERY = """(
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_ts, trade_id) <= 1000 AS is_oldest
    FROM trades QUALIFY n >= 20)"""

EXPECTATIONS = {
    "publish_trades": Expectation(
        "msg_key:string,payload:string,trade_id:string,trade_ts:timestamp,symbol:string,price:decimal(10,2),volume:int,"
        "trade_type:string,total_value:decimal(20,2),is_anomaly:boolean",
        "trade_id",
        """SELECT (r.trade_ts, r.symbol, r.price, r.volume, r.trade_type, r.is_anomaly, msg_key) IS NOT DISTINCT FROM
                  (t.trade_ts, t.symbol, t.price, t.volume, t.trade_type, t.is_anomaly, nullif(t.symbol, '')),
                  r.total_value = t.price::DECIMAL(20,2) * t.volume
           FROM result r FULL JOIN trades t USING (trade_id)""",
    ),
    "replay_trade_history": Expectation(
        "partition_id:bigint,msg_offset:bigint,trade_id:string,trade_ts:timestamp,symbol:string,message_no:bigint,"
        "open_window_start:timestamp",
        "trade_id",
        """SELECT r.symbol = t.symbol, r.trade_ts = t.trade_ts, open_window_start = date_trunc('minute', t.trade_ts),
                  partition_id BETWEEN 0 AND 11, partition_id = min(partition_id) OVER (PARTITION BY t.symbol),
                  message_no = row_number() OVER (PARTITION BY t.symbol ORDER BY t.trade_ts, trade_id),
                  rank() OVER (PARTITION BY partition_id ORDER BY msg_offset)
                      = rank() OVER (PARTITION BY partition_id ORDER BY t.trade_ts, trade_id)
           FROM result r FULL JOIN trades t USING (trade_id)""",
    ),
    "approx_trade_quantiles": Expectation(
        "symbol:string,measure_name:string,pct:int,trade_count:bigint,estimate:decimal(15,2)",
        "symbol, measure_name, pct",
        """SELECT trade_count = count(*), bool_or(value = estimate), count(*) OVER (PARTITION BY symbol) = 15,
                  count(*) FILTER (value < estimate) <= (pct / 100 + 0.001) * count(*) + 1,
                  count(*) FILTER (value <= estimate) >= (pct / 100 - 0.001) * count(*) - 1
           FROM result FULL JOIN (UNPIVOT trades ON price, volume, total_value INTO NAME measure_name VALUE value)
           USING (symbol, measure_name) GROUP BY symbol, measure_name, pct, trade_count""",
    ),
    "approx_ingest_latency": Expectation(
        "hour_start:timestamp,trade_count:bigint,slow_trades:bigint,p50_micros:bigint,p95_micros:bigint,"
        "p99_micros:bigint,max_micros:bigint",
        "hour_start",
        """SELECT min(trade_count) = count(*), min(slow_trades) = count(*) FILTER (micros > 1000000),
                  min(max_micros) = max(micros), bool_and(p95_micros BETWEEN p50_micros AND p99_micros),
                  count(*) FILTER (micros < p95_micros) <= 0.951 * count(*) + 1,
                  count(*) FILTER (micros <= p95_micros) >= 0.949 * count(*) - 1
           FROM result FULL JOIN (
               SELECT date_trunc('hour', created_at) AS hour_start, epoch_us(created_at) - epoch_us(trade_ts) AS micros
               FROM trades WHERE created_at IS NOT NULL) USING (hour_start) GROUP BY hour_start""",
    ),
    "approx_distinct_activity": Expectation(
        "period_start:timestamp,row_count:bigint,distinct_trades:bigint,active_symbols:bigint,trades_so_far:bigint,"
        "symbols_so_far:bigint",
        "period_start",
        """SELECT min(row_count) = count(*) FILTER (arrived_at >= period_start),
                  abs(min(trades_so_far) - count(DISTINCT trade_id)) <= greatest(2, 0.05 * count(DISTINCT trade_id)),
                  abs(min(symbols_so_far) - count(DISTINCT symbol)) <= greatest(2, 0.05 * count(DISTINCT symbol))
           FROM result JOIN trade_feed ON arrived_at < period_start + INTERVAL 5 MINUTE GROUP BY period_start""",
    ),
    "label_classifier": Expectation(
        "trade_id:string,symbol:string,is_anomaly:boolean,probability:double,predicted:boolean",
        "trade_id",
        """SELECT count(*) = (SELECT count(*) FROM trades WHERE trade_ts >= '2025-02-12'),
                  bool_and(probability BETWEEN 0 AND 1 AND predicted = (probability >= 0.5)),
                  avg((probability - is_anomaly::INT) ** 2) <= var_pop(is_anomaly::INT) / 2
           FROM result""",
    ),
    "train_anomaly_models": Expectation(
        f"symbol:string,n_train:int,sample_size:int,n_trees:int,{BASELINE_SCHEMA},threshold:double,flagged_rows:int",
        "symbol",
        f"""SELECT n_train = n, sample_size = least(256, n), n_trees = 100, abs(price_mean - mean) < 1e-6,
                   threshold >= -1 AND threshold < 0, flagged_rows <= ceil((n - 1) / 20)
            FROM result FULL JOIN (
                SELECT symbol, count(*) AS n, avg(price) AS mean FROM {TRAINING_SUBQUERY} WHERE is_oldest GROUP BY symbol
            ) USING (symbol)""",
    ),
    "train_and_score_history": Expectation(
        "trade_id:string,symbol:string,in_training:boolean,score:double,threshold:double,pattern_flag:boolean,"
        "price_flag:boolean,volume_flag:boolean",
        "trade_id",
        f"""SELECT in_training = is_oldest, score >= -1 AND score < 0, pattern_flag = (score < threshold),
                   abs(threshold - quantile_cont(score, 0.05) FILTER (in_training) OVER (PARTITION BY r.symbol)) < 1e-9
            FROM result r FULL JOIN {TRAINING_SUBQUERY} USING (trade_id)""",
    ),
    "refresh_model_store": Expectation(
        f"symbol:string,outcome:string,n_train:int,n_trees:int,{BASELINE_SCHEMA},threshold:double",
        "symbol",
        f"""SELECT n_trees = 100, (outcome = 'added') = (m.n_train IS NULL),
                   if(outcome = 'kept', r.threshold = m.threshold, r.n_train = least(n, 1000))
            FROM result r FULL JOIN symbol_models m USING (symbol)
            FULL JOIN (SELECT DISTINCT symbol, n FROM {TRAINING_SUBQUERY}) USING (symbol)""",
    ),
    "stream_throughput_report": Expectation(
        "job:string,batches:bigint,input_rows:bigint,busy_seconds:double,trades_per_second:double,"
        "target_trades_per_second:double,meets_rate:boolean,write_delay_seconds:double,"
        "target_write_delay_seconds:double,meets_delay:boolean",
        "job",
        """SELECT count(*) OVER () = 2, abs(trades_per_second * busy_seconds - input_rows) < 1e-6,
                  input_rows = if(job = 'ingest', (SELECT count(*) FROM trade_messages),
                                                  (SELECT count(*) FROM trade_feed))
           FROM result""",
    ),
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield futures of each query's schema and rows.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name):
        result = named_queries()[name](spark, data_dir)
        return result.schema.simpleString(), result.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTATIONS}


def test_every_query_has_either_reference_sql_or_expectation():
    assert {case.id for case in get_query_sql_params()} ^ set(EXPECTATIONS) == set(
        named_queries()
    )


@pytest.mark.parametrize("name", EXPECTATIONS)
def test_query_satisfies_schema_unique_key_and_invariants(results, data_dir, name):
    (schema, result), (expected_columns, unique_key, invariant_sql) = (
        results[name].result(),
        EXPECTATIONS[name],
    )
    assert schema == f"struct<{expected_columns}>"
    assert (
        run_sql(
            data_dir, f"SELECT DISTINCT {unique_key} FROM result", result=result
        ).num_rows
        == result.num_rows
    )
    checks = run_sql(data_dir, invariant_sql, result=result).to_pydict()
    assert [
        check for check, outcomes in checks.items() if set(outcomes) != {True}
    ] == []
