"""Shared fixtures for the Spark session and test data snapshots."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_snapshot, write_snapshot
from tests.support import LARGE_DATA_CONF, session_settings
from tillhouse.queries import snapshot
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a zone with DST and a large UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(snapshots: Path) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("empty")
    write_snapshot(snapshot_dir, {})
    return str(snapshot_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def query_lake(lake: Lake, monkeypatch: pytest.MonkeyPatch) -> Lake:
    """Patch queries to write to the test lake so their output files can be inspected."""
    monkeypatch.setattr(snapshot, "new_lake", lambda spark: lake)
    return lake


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield
