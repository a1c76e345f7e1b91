"""Shared fixtures: a local Spark session and the test data directories."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerflow.sources.jdbc import JdbcConfig
from tests.awkward import write_edge_case_dataset, write_empty_dataset

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a time zone with daylight saving to expose accidental shifts of local timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def database() -> JdbcConfig:
    """JDBC config for an empty in-memory Derby database in Spark's JVM. No port is opened."""
    return JdbcConfig(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with about 2,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with about 20,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Data directory with about 200,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small data directory of edge cases: many nulls, duplicates, ties and malformed strings."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with empty tables."""
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))
