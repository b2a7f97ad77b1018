"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the sample tables (with subfolders sf0.001, sf0.01,
sf0.1 and odd) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds the sample tables", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from changefeed.session import build_session

    chk = tempfile.mkdtemp(prefix="changefeed-test-chk-")
    session = build_session(
        master="local[8]",
        app_name="changefeed-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": chk, "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="changefeed-test-")
