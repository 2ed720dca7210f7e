"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.edge_tables import write_edge_tables
from tillwatch.session import build_session
from tillwatch.sources.store import create_store


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated sample tables: 30,000 events across 833 merchants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    """Directory of small tables covering boundary cases and malformed values."""
    return write_edge_tables(tmp_path_factory.mktemp("edge"))


@pytest.fixture(scope="session", params=["sample_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return create_store(spark, str(tmp_path / "store"))
