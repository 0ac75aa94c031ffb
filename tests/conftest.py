from __future__ import annotations

import os

import pytest

from streamlens.session import build_session
from tests import tables
from tests.replay import JobHarness

# The skew tests read task sizes from the event log. These events contain full query plans and would bloat it.
UNLOGGED_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "streamlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            # Results must not depend on the session time zone, so the tests use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case tables with ties, boundary values, duplicates, hot keys and malformed rows."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write tables that are empty except for one row in the site registry."""
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), sites=[("a.example", "north")]
    )


@pytest.fixture
def rig(spark, tmp_path):
    yield JobHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()
