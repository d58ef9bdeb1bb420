"""Shared fixtures for the Spark session, the sample data, and switching between single-task and distributed code paths."""

import os

import pytest

from cograph.session import build_session, session_settings
from cograph.settings import HOT_GROUP_ROWS, MAX_BROADCAST_ROWS, MAX_TASK_EDGES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "cograph-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tight_bounds(spark):
    """Lower the size thresholds so that a graph of a dozen edges counts as large and a key with four rows as skewed."""
    with session_settings(
        spark, {MAX_TASK_EDGES.key: 8, HOT_GROUP_ROWS.key: 3, MAX_BROADCAST_ROWS.key: 3}
    ):
        yield


@pytest.fixture
def lasting_scratch(monkeypatch):
    """Keep scratch tables until the session ends, so that intermediate results can be read afterwards."""
    monkeypatch.setattr("cograph.plans.scratch._remove", lambda *_: None)


@pytest.fixture(params=["default bounds", "tight bounds"])
def any_bounds(request):
    """Run a test twice: once with all data fitting in a single task, and once on the code paths for large inputs."""
    if request.param == "tight bounds":
        request.getfixturevalue("tight_bounds")
