from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flowsift.operators.joins import BROADCAST_LIMIT_CONF
from flowsift.session import build_session
from tests.awkward import write_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "flowsift tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, small_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the given rows as input tables to a new directory and returns its path.

    Other tables are empty, except ``attack_families``, which defaults to the standard taxonomy.
    """
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code path used when both sides are large."""
    conf_keys = (BROADCAST_LIMIT_CONF, "spark.sql.autoBroadcastJoinThreshold")
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)
