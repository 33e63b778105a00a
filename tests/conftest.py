import os

import pytest

from tests.support import session_settings
from tickloom.operators.joins import MAX_BROADCAST_SETTING
from tickloom.operators.slices import MIN_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def many_slices(spark):
    """Force small inputs to be partitioned into slices, exercising the large-table code path."""
    with session_settings(spark, {MIN_ROWS_SETTING: "1"}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins for all lookup tables."""
    with session_settings(
        spark,
        {MAX_BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
