"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os

import pytest

from bankloom.operators.ordered import MIN_BLOCK_ROWS_SETTING
from bankloom.session import build_session
from bankloom.sources.folders import CHECKPOINT_DIR_KEY
from bankloom.sources.warehouse import Warehouse
from tests.odd_bank import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    # Use tiny blocks so hot keys in the test data take the same code path as heavily skewed keys on a cluster.
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "20")
    # A time zone with daylight saving time exposes any step that treats a wall-clock time as an instant.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_bank")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
