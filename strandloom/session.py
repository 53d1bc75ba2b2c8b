"""Spark session setup, with helpers for config overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins between reads and annotations rely on AQE to split skewed partitions at high-coverage loci.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job exceeds the default codegen cache size, and streaming reuses the same classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_lock = Lock()
# Maps each overridden (session, config key) to its reference count and original value.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings, leaving cores, memory and partitions to the cluster."""
    builder = SparkSession.builder.appName("strandloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions.

    Use it for stages whose cost isn't reflected in their data size and whose partitions AQE must not coalesce.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session setting within a ``with`` block. If threads overlap, the last to exit restores it."""
    with _lock:
        ref_count, original = _active_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        spark.conf.set(key, str(value))
        _active_overrides[spark, key] = (ref_count + 1, original)
    try:
        yield
    finally:
        with _lock:
            ref_count, _ = _active_overrides.pop((spark, key))
            if ref_count > 1:
                _active_overrides[spark, key] = (ref_count - 1, original)
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
