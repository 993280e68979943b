"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest

from cloudtally.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "cloudtally-tests",
        {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
