"""Shared fixtures: one local Spark session and the test tables folder."""

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from tripwise.session import build_session

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", "tripwise-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": f"{run}/checkpoints",
        "spark.sql.warehouse.dir": f"{run}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
