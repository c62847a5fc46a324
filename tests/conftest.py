"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow two attempts per task so that tests can inject a failure into the first.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with a few thousand rows each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Directory of small tables with nulls, non-finite values, unusual text, duplicates and hot keys."""
    return odd_tables.write_dirty_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def one_row_dir(small_dir, tmp_path_factory) -> str:
    return odd_tables.write_truncated_tables(
        small_dir, tmp_path_factory.mktemp("one_row"), n_rows=1
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return odd_tables.write_truncated_tables(
        small_dir, tmp_path_factory.mktemp("empty"), n_rows=0
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic and dirty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "odd_dir", "one_row_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the realistic, dirty and single-row datasets."""
    return request.getfixturevalue(request.param)
