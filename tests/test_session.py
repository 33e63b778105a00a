"""Tests for checkpoint directory selection, caching, and recovery from lost shuffle output."""

from types import SimpleNamespace

import pytest

from tests.support import (
    create_df,
    generate_random_trades,
    collect_records,
    make_stump_model,
    values,
)
from tickloom.operators.forest import score_isolation_forest
from tickloom.operators.ordered import with_row_number
from tickloom.schemas import MODEL_SCHEMA
from tickloom.session import cached, materialize, get_shared_dir


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub and a list that records the checkpoint directories set on it.

    A stub is needed because a real session cannot change its master.
    """
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {})[0])


def test_local_session_gets_default_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [get_shared_dir(session)] == checkpoint_dirs


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            assert values(df, "id") == [0, 1, 2]
        assert df.is_cached
    assert not df.is_cached


def test_lost_shuffle_output_is_recomputed_deterministically(spark, many_slices):
    trades = create_df(spark, generate_random_trades(2_000))
    models = create_df(spark, [make_stump_model("HOT")], MODEL_SCHEMA)
    numbered = with_row_number(
        materialize(trades), "number", ["trade_ts", "trade_id"], ["symbol"]
    )
    result = score_isolation_forest(numbered, models)
    expected = collect_records(result)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_records(result) == expected
