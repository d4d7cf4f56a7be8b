"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Ingestion overflows the default codegen cache, which would make a stream recompile on every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_SETTINGS
) -> SparkSession:
    """Apply defaults for any settings not already set on the session. Called by the library's readers."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured Spark session. Master and resources come from `settings` or from spark-submit."""
    builder = SparkSession.builder.appName("tunetable").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, total_load: int, load_per_task: int
) -> int:
    """Return the number of tasks needed to stay within `load_per_task`, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, ceil(total_load / load_per_task))


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` only if it has fewer partitions than the cluster has cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
