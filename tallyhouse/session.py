"""Create and configure Spark sessions, and run actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_STEPS = 8


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override the session config and restore it on exit. Keys that already have the requested value are skipped."""
    original_conf = {
        key: old
        for key, new in changes.items()
        if (old := spark.conf.get(key, None)) != new
    }
    for key in original_conf:
        spark.conf.set(key, changes[key])
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small tables do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
