"""Shared fixtures for the local Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from matchlake.session import build_session
from matchlake.sources.lake import Lake
from tests.building import write_inputs
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            # Test jobs are tiny, so fast JIT compilation matters more than peak performance.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "4",
            # Neither UTC nor the reporting time zone, to expose any reliance on the session zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def big_spark(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "big_spark"], ids=["small", "large"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="session", params=["sample_dir", "odd_dir"], ids=["sample", "odd"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)
