from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from clickloom.operators.lookup import BROADCAST_SETTING, HOT_KEY_SETTING
from clickloom.runtime import create_small_dataframe
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.planted import write_synthetic_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        # Allow two attempts per task so that tests can inject a failure into the first attempt.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # Tests run many short jobs, so reduce the overhead of recompiling plans and capturing call sites.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tiny_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory) -> str:
    return write_empty_tables(tiny_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted_tables(tmp_path_factory) -> str:
    return write_synthetic_tables(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def table(spark) -> Callable:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark session config values for the duration of one test."""
    overridden_keys = []

    def set_conf(name: str, value: object) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def large_tables(setting) -> Callable[[], None]:
    """Return a function that simulates large tables by disabling broadcasts and lowering the hot key threshold."""

    def simulate_large_tables() -> None:
        setting(BROADCAST_SETTING, -1)
        setting(HOT_KEY_SETTING, 10)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)

    return simulate_large_tables
