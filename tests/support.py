"""Test data builders and assertion helpers. All trades and messages are synthetic."""

import json
import math
import random
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.decoding import MESSAGE_FIELDS
from tickloom.plans.catalog import named_queries
from tickloom.sources.datasets import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def trade(trade_id, seconds=0, symbol="AAA", price="100.00", volume=100, **overrides):
    price = Decimal(price)
    return {
        "trade_id": str(trade_id),
        "trade_ts": at(seconds),
        "symbol": symbol,
        "price": price,
        "volume": volume,
        "trade_type": "BUY",
        "total_value": price * volume,
        "is_anomaly": False,
        **overrides,
    }


def make_arrival_metadata(offset, partition=0):
    return {"partition_id": partition, "msg_offset": offset, "arrived_at": at(offset)}


def make_feed_row(offset, seconds, partition=0, **fields):
    return {
        **make_arrival_metadata(offset, partition),
        **trade(fields.pop("trade_id", f"t{offset}"), seconds, **fields),
    }


def generate_random_trades(
    count, seed=0, symbols=("HOT", "HOT", "HOT", "AAA", "hot ", ""), span_seconds=3600
):
    """Generate trades with skewed symbols, many tied timestamps, and some zero, negative and extreme amounts."""
    rng = random.Random(seed)
    return [
        trade(
            f"r{index:05d}",
            rng.choice(
                [
                    rng.uniform(0, span_seconds),
                    60 * rng.randrange(span_seconds // 60),
                    120,
                ]
            ),
            rng.choice(symbols),
            Decimal(
                rng.choice([0, -500, 90_000])
                if rng.random() < 0.05
                else rng.randint(9_000, 11_000)
            )
            / 100,
            (
                rng.choice([0, -7, 50_000, 50_001, 2**31 - 1])
                if rng.random() < 0.1
                else rng.randint(100, 10_000)
            ),
            is_anomaly=rng.choice([True, False, False, None]),
        )
        for index in range(count)
    ]


def make_stump_model(symbol="AAA", **overrides):
    """Build a single-tree model that flags volumes above 1,000. Price and volume baselines have mean 100 and std 10."""
    tree = {
        "feature_index": [1, -1, -1],
        "split_value": [1000.0, 0.0, 0.0],
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
        "node_size": [20, 19, 1],
    }
    baseline = {
        "price_mean": 100.0,
        "price_std": 10.0,
        "volume_mean": 100.0,
        "volume_std": 10.0,
    }
    scaler = {"feature_mean": [0.0] * 13, "feature_scale": [1.0] * 13}
    forest = {
        "n_train": 20,
        "contamination": 0.05,
        "sample_size": 20,
        "threshold": -0.6,
        "trees": [tree],
    }
    return {"symbol": symbol, **baseline, **scaler, **forest, **overrides}


def payload(row):
    fields = {**row, "timestamp": row["trade_ts"].replace(tzinfo=None).isoformat()}
    return json.dumps({name: fields[name] for name in MESSAGE_FIELDS}, default=float)


def make_message(offset, content, partition=0):
    """Build a message from a raw payload, or from a trade dict serialized as JSON."""
    return {
        **make_arrival_metadata(offset, partition),
        "payload": payload(content) if isinstance(content, dict) else content,
    }


def create_df(spark, rows, schema=schemas.TRADE_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
    )


def generate_trades_df(spark, start, end, step=1):
    """Generate trades for 10 symbols at 20 per second, deriving trade IDs and offsets from the range values."""
    timestamp_expr = f"timestamp_millis({int(BASE_TIME.timestamp()) * 1000} + id * 50)"
    df = spark.range(start, end, step, 4).selectExpr(
        *[
            "0L AS partition_id",
            "id AS msg_offset",
            f"{timestamp_expr} AS arrived_at",
            f"{timestamp_expr} AS trade_ts",
        ],
        *[
            "concat('TRD', 1000000000 + id) AS trade_id",
            "concat('S', id % 10) AS symbol",
            "'BUY' AS trade_type",
        ],
        *[
            "100 AS price",
            "100 AS volume",
            "10000 AS total_value",
            "false AS is_anomaly",
        ],
    )
    return df.to(StructType.fromDDL(schemas.FEED_SCHEMA))


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as a sorted list: scalars for one column, tuples for several."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns))),
        key=_nulls_first_key,
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def measured_work(spark):
    """Yield a dict that is populated on exit with the ``read`` and ``shuffled`` row counts of the block's tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {"read": 0, "shuffled": 0}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id) is None:
            # Spark evicts skipped stages from the status store early.
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()


def get_query_sql_params():
    """Return pytest parameters pairing each query with the same-named statement in its sibling ``_sql`` module."""
    params = []
    for name, query in named_queries().items():
        statement = getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        if statement:
            params.append(pytest.param(query, statement, id=name))
    return params


def run_sql(data_dir, statement, **arrow_tables):
    """Run a DuckDB statement over a dataset directory and any extra tables, and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        for name, arrow_table in arrow_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _get_column_types(table):
    types = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
    return list(zip(table.schema.names, types))


def _get_sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        zip(*[table[field.name].to_pylist() for field in fields_floats_last]),
        key=_nulls_first_key,
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
