"""Shared fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from assayer import execution
from assayer.session import build_session
from assayer.sources.literals import from_rows
from assayer.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_tables


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tiny tables the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone far from UTC to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: from_rows(spark, rows, schema)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing to simulate a large table with many shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, small_tables, tmp_path_factory):
    """Return a directory containing the small tables plus the edge-case rows."""
    tables = {name: EDGE_CASE_ROWS.get(name, []) for name in SCHEMAS}
    return write_tables(
        tmp_path_factory.mktemp("awkward"), tables, added_to=small_tables
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))
