"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from telemetra.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="telemetra-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
