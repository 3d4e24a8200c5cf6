"""The shared local Spark session of the tests."""

from __future__ import annotations

import tempfile

import pytest

from flagwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        app="flagwise-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="flagwise-tests-"),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
