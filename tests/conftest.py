"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fairdays import Warehouse, build_session
from fairdays.runtime import BROADCAST_BYTES_CONF, SKEW_THRESHOLD_ROWS_CONF
from tests.awkward_landing import write_edge_case_landing

# Tests write thousands of small files, and Hadoop forks a process to set permissions on each.
JVM_OPTIONS = "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC -Xms3g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Local session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Session that forces the large-data code paths: skew handling on, broadcast joins off."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_CONF, "-1")
    session.conf.set(SKEW_THRESHOLD_ROWS_CONF, "0")
    return session


@pytest.fixture(params=["spark", "spread_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Empty warehouse in a temporary directory."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Landing directory with realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small landing directory with edge-case data."""
    return write_edge_case_landing(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over both landing directories."""
    return request.getfixturevalue(request.param)
