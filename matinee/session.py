"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Without this, adaptive query execution leaves a hot key in a single task whenever a downstream
# operator could reuse the join's partitioning.
SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Rows of IDs compress very well and often fan out, so even small partitions are expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("matinee").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_if_unset(spark: SparkSession, setting: str, value: str) -> bool:
    """Set a runtime config value unless it is already set. Return whether the value was applied."""
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, value)
    return is_unset


@contextmanager
def default_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Apply :func:`set_if_unset` for the duration of a ``with`` block."""
    was_unset = set_if_unset(spark, setting, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    The steps inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
