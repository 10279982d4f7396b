"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read stored tables skip when it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")
if hasattr(__import__("time"), "tzset"):
    __import__("time").tzset()


@pytest.fixture(scope="session")
def spark():
    from finmart.session import build_session
    scratch = tempfile.mkdtemp(prefix="finmart-tests-")
    session = build_session("local[4]", "finmart-tests", shuffle_partitions=4, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not found")
    return path


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} not found")
    return path
