"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetwatch.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetwatch-test-")
    session = build_session("local[4]", "fleetwatch-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetwatch-out-")


@pytest.fixture(scope="session")
def week_dir(spark, odd_dir) -> str:
    """The odd tables with the readings of their first five days, for comparisons that fit every hour twice."""
    folder = tempfile.mkdtemp(prefix="fleetwatch-week-")
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet")
    end = readings.selectExpr("min(ts_ms) + 5 * 86400000").first()[0]
    readings.filter(readings.ts_ms < end).write.parquet(f"{folder}/readings.parquet")
    for name in ("reading_lines", "sensors", "sensor_types"):
        os.symlink(f"{odd_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder
