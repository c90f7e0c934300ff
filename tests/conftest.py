"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd is read from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rewardlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_root() -> str:
    return tempfile.mkdtemp(prefix="rewardlens-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_root):
    session = build_session(
        master="local[4]",
        app_name="rewardlens-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch_root, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch_root, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch_root, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def out_dir(scratch_root) -> str:
    return tempfile.mkdtemp(prefix="out-", dir=scratch_root)
