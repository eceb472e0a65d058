"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from examlake.operators.sizing import TINY_BYTES_SETTING
from examlake.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables

# Simulate large data: no table qualifies as small and partition coalescing is disabled.
LARGE_DATA_SETTINGS = {
    TINY_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Speed up the many tiny test jobs with C1-only compilation, a small young generation and vfork.
# Process launch cost matters because Hadoop spawns a subprocess for each local file it creates.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn200m "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    if sys.platform == "linux":
        os.environ.setdefault("SPARK_SUBMIT_OPTS", _JVM_OPTIONS)
    settings = {
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for name, value in LARGE_DATA_SETTINGS.items():
        configure(name, value)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, str]]:
    """Record the directory name and optimised plan of every Parquet table the test writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().optimizedPlan()
        plans.append((Path(path).name, plan.toString()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
