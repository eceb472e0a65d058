"""Spark session setup and runtime utilities shared by jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Thread
from typing import Any, Protocol, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OBSERVATION_TIMEOUT_SECONDS = 30


class ObservedMetrics:
    """Metrics defined as SQL aggregates and collected while a DataFrame is written."""

    def __init__(self, *metric_exprs: str) -> None:
        self._figures = [F.expr(expr) for expr in metric_exprs]
        self._observation: Observation | None = None

    def attach(self, rows: DataFrame) -> DataFrame:
        """Attach an observation to `rows`. Write the returned DataFrame to collect the metrics."""
        self._observation = Observation()
        return rows.observe(self._observation, *self._figures)

    def read(self, stored: DataFrame | Callable[[], DataFrame]) -> dict[str, Any]:
        """Return the metrics by name, given the `stored` DataFrame or a function that loads it.

        Falls back to scanning `stored` only if nothing was observed: either an earlier run wrote
        the data, or Spark's listener bus, which drops events when it is full, lost the metrics.
        """
        metrics: dict[str, Any] = {}
        if self._observation is not None:
            fetch_thread = Thread(
                target=lambda: metrics.update(self._observation.get), daemon=True
            )
            fetch_thread.start()
            fetch_thread.join(_OBSERVATION_TIMEOUT_SECONDS)
        if metrics:
            return metrics
        return (
            (stored() if callable(stored) else stored)
            .agg(*self._figures)
            .first()
            .asDict()
        )


class Stage(Protocol):
    """Materializes an intermediate result under a label and returns the stored DataFrame."""

    def __call__(
        self, rows: DataFrame, label: str, gauge: ObservedMetrics | None = None
    ) -> DataFrame: ...


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = (
        SparkSession.builder.appName("examlake")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="examlake-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/examlake/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, gauge: ObservedMetrics | None = None
) -> DataFrame:
    """Materialize `rows` as shared Parquet, which survives executor loss and has a known size."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, label)
    (gauge.attach(rows) if gauge else rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings for the actions in the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as the action finishes.

    Otherwise they remain until garbage collection, and a job with several materialized steps needs
    disk space for all of their shuffle files at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, preserving partitioning and ordering."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run one Spark job per key concurrently, so that small jobs don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
