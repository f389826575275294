"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from trackmine.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="trackmine-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="trackmine-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="trackmine-out-", dir="/tmp")
