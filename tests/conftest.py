"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable. Checkpoints go to a fresh scratch
folder, set only because a unit test has no cluster-provided one.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplake.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_feed(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def feed(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_feed(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplake-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        "shoplake-tests",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
