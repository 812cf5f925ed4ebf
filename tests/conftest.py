"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from songtide.plans.sandbox import Sandbox
from songtide.session import build_session
from songtide.sources.scratch import Scratch
from tests.odd_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session in a non-UTC time zone, to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("songtide-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a realistic sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case dataset with ties, duplicates, nulls and malformed text."""
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Sandbox:
    """An empty warehouse."""
    return Sandbox(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """A scratch folder for an operator's intermediate tables."""
    with Scratch(spark) as folder:
        yield folder


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """A function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins to mimic cluster-scale plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
