"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These take effect only when a session starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # One consumer micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression costs several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_REQUIRED_CONF = {
    # Use UTC to extract date/time fields and to parse timestamps that have no time zone.
    "spark.sql.session.timeZone": "UTC",
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Adaptive query execution splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
_PREFERRED_CONF = {
    # With few partitions, one holding a third of all rows stays below the default 5x the median.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics for skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which very wide projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_PREFERRED_LOCAL_CONF = {
    # In local mode, listing daily partitions on the driver is faster than one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # File open overhead dominates writes of small daily partitions, so spread them over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}
_CONFIGURED_KEY = "spark.creditweir.configured"
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("creditweir").config(map=_STARTUP_CONF)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(extra_conf or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. The table readers call this.

    Settings required for correctness are always applied; tuning defaults apply only if unset.
    """
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if not spark.conf.get(_CONFIGURED_KEY, None):
        tuning_conf = (
            _PREFERRED_CONF | _PREFERRED_LOCAL_CONF
            if is_local(spark)
            else _PREFERRED_CONF
        )
        for key, value in tuning_conf.items():
            spark.conf.set(key, spark.conf.get(key, value))
        spark.conf.set(_CONFIGURED_KEY, "true")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], T],
    at_once: int = _MAX_CONCURRENT_ACTIONS
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    All actions finish before the first exception is raised, so no writes are still in progress
    while the caller handles it.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
