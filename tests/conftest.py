"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from tablewright.runtime.session import build_session
from tablewright.runtime.sizing import create_local_df
from tablewright.runtime.workspace import settle
from tests.support.planted import make_synthetic_table
from tests.support.rough import write_dirty_tables

# Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_TABLE_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for the test."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(small_data, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def planted(spark):
    return settle(make_synthetic_table(spark))
