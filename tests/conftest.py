"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rankmargin.session import create_session_builder
from tests.support.tables import Tables, write_edge_case_tables, write_tables

# "built" is a small generated edge-case dataset; other names are directories in TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLES", "built,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone with daylight saving time to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_edge_case_tables(tmp_path_factory.mktemp("built"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=TABLE_SETS)
def tables(request: pytest.FixtureRequest) -> Tables:
    if request.param == "built":
        return request.getfixturevalue("built")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def fine_grained(spark: SparkSession) -> Iterator[None]:
    """Simulate large-scale execution with many partitions, small Arrow batches and shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
