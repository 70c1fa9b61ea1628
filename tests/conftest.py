"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barsmith.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use an unusual UTC offset with DST to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Resolve the data folder fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)
