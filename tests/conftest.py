"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live under the folder named by TEST_DATA_DIR, which holds the
sf0.001, sf0.01 and sf0.1 sub-folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from topupflow.session import build_session
from topupflow.sources import ensure_work_root


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", app_name="topupflow-tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    # Outputs go under spark.checkpoint.dir; tests choose their own folder
    # only when the environment names none.
    ensure_work_root(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request) -> str:
    """The sf0.01 tables, and a small copy with NULLs, repeated rows and repeated keys."""
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
