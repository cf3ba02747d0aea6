"""Shared fixtures: a session-scoped SparkSession and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from nestflow import storage
from nestflow.catalog import create_unique_database
from nestflow.operators.skew import HOT_KEY_ROWS_SETTING
from nestflow.session import build_session, session_settings
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": (base_dir / "shared").as_uri(),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # An unusual UTC offset exposes results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow two attempts per task, for tests that inject a task failure.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: salt hot keys and disable broadcast joins."""
    settings = {HOT_KEY_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing of small shuffle partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["hadoop", "arrow"])
def each_file_system(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run with each file system backend: Hadoop (classic session) and Arrow (Spark Connect)."""
    monkeypatch.setattr(storage, "is_remote", lambda: request.param == "arrow")


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_unique_database(spark)
