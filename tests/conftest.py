"""Shared fixtures for Spark sessions and test data."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from partflow.session import create_session_builder
from tests.odd_tables import write_edge_case_tables
from tests.sessions import with_large_data_settings

cloudpickle.register_pickle_by_value(sys.modules[__package__])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session that retries a failed task once."""
    session = (
        create_session_builder("tests")
        .master("local[*,2]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """A session configured so that small inputs exercise the large-data code paths."""
    return with_large_data_settings(spark)


@pytest.fixture(scope="session", params=["small", "large"])
def any_spark(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """A session parametrized over the default and large-data settings."""
    return spark if request.param == "small" else with_large_data_settings(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root folder of the test datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """A data folder of small tables containing edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
