"""Spark session setup with the settings that the jobs are tuned for, plus session utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Static configs that can't be changed after the session starts. Capturing call sites triples plan
# construction time, and the iterative jobs generate more classes than the default codegen cache
# holds.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "pubweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster settings take precedence over ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so executors don't need this package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If any fails, the error is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution (AQE) won't resize.

    Uses the session's setting. If that is unset in local mode, uses one partition per core.
    """
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply ``defaults`` for the keys that are not already set on the session."""
    return changed_settings(spark, _unset_defaults(spark, defaults))


def min_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager:
    """Temporarily use at least this many shuffle partitions, so that sorts fit in memory.

    AQE coalesces small partitions, but never splits uniformly large ones. An initial partition
    count that is already set on the session is left unchanged.
    """
    has_enough = partitions <= int(spark.conf.get(SHUFFLE_PARTITIONS))
    return default_settings(
        spark, {} if has_enough else {INITIAL_PARTITIONS: str(partitions)}
    )


def _unset_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
