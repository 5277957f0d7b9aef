"""Spark session configuration and helpers for jobs that run multiple actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans. Generated code is reused only if it stays in
    # the codegen cache and each streaming query run does not get its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a few dozen shard folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with the defaults and ``overrides``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    settings = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("varve").config(map=settings).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings to actions run within the context and restore the old values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Blocks lost with an executor are recomputed."""
    # Let AQE coalesce the cached plan, or every shuffle partition becomes a task and a small file.
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with scoped_settings(rows.sparkSession, cache_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
