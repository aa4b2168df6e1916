"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfpulse.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from shelfpulse.session import create_local_session
from shelfpulse.workspace import CHECKPOINT_DIR_KEY
from tests.events import get_event_log_config
from tests.tables import make_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "3",
        **get_event_log_config(tmp_path_factory.mktemp("events")),
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_local_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with low size limits, forcing operators onto their large-data code paths."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "20")
    session.conf.set(MAX_BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def get_sample_data_dir(dataset_name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), n_files=3, **make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
