"""Shared Spark session and data folders for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rookery.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rookery-tests-")
    session = build_session(
        "rookery-tests", master="local[4]", shuffle_partitions=4,
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
           "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def _plain(value):
    return round(float(value), 8) if isinstance(value, (float, Decimal, int)) else value


@pytest.fixture(scope="session")
def assert_same_rows():
    """Compares a DataFrame with rows of another engine, in any order."""
    def check(found, expected: list) -> None:
        times = {name: F.col(name).cast("timestamp_ntz") for name, kind in found.dtypes if kind == "timestamp"}
        got, wanted = (Counter(tuple(map(_plain, row)) for row in rows)
                       for rows in (found.withColumns(times).collect(), expected))
        assert wanted and got == wanted
    return check
