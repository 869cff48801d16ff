"""Shared fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterhouse.runtime.session import build_session
from meterhouse.sources.tables import BillingTables
from tests.awkward_data import EdgeCaseDataGenerator
from tests.builders import DataFrameBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Callable[[str], BillingTables]:
    """Return a loader for the sample tables at a given scale factor, such as 'sf0.001'."""
    samples_dir = os.environ.get("TEST_DATA_DIR")
    if not samples_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: BillingTables(spark, os.path.join(samples_dir, scale))


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture(scope="session")
def awkward(
    make: DataFrameBuilder, tmp_path_factory: pytest.TempPathFactory
) -> BillingTables:
    data_dir = EdgeCaseDataGenerator(make, seed=1).write(
        str(tmp_path_factory.mktemp("data"))
    )
    return BillingTables(make.spark, data_dir)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a Spark config setter and restore the original values after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(setting: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to simulate tables at cluster scale."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
