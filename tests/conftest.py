from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from swipehouse.operators.hot_keys import MIN_HOT_ROWS_SETTING
from swipehouse.session import local_session
from tests import made_up

SHUFFLE_PARTITIONS = "3"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving, to catch code that treats wall-clock times as instants."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": SHUFFLE_PARTITIONS,
    }
    session = local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A realistic snapshot of about ten thousand transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """A snapshot ten times the size of ``sample_dir``, for evaluating estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Simulate a large table: treat a key with a twelfth of the rows as hot, and disable automatic broadcast joins."""
    settings = {
        MIN_HOT_ROWS_SETTING: "5",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
    spark.conf.set("spark.sql.shuffle.partitions", SHUFFLE_PARTITIONS)
