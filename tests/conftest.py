import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridelake.session import build_session
from tests.building import JobHarness, write_dataset
from tests.odd_rows import EDGE_CASE_TABLES

SETTINGS = {
    # Retry a failed task once, to mimic task retries on a cluster.
    "spark.master": "local[*,2]",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "3",
    # Use a non-UTC zone to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # Tests run many tiny jobs, so tune the JVM for start-up time rather than peak throughput.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("ridelake tests", SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dataset(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest sample dataset with edge-case rows appended to its tables."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), samples / "sf0.001", **EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stage(spark: SparkSession, tmp_path: Path) -> JobHarness:
    return JobHarness(spark, tmp_path)
