"""Spark session setup tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Building the star schema compiles several hundred stages; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# By default, a file stream silently skips files over a week older than the newest it has seen.
# This can affect files that were moved or copied with their modification time preserved.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}

_SETTINGS_LOCK = threading.RLock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallystar").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the ``with`` block, skipping keys already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def temporary_bounds(
    spark: SparkSession,
    max_bytes: Mapping[str, int],
    min_counts: Mapping[str, int] | None = None,
) -> Iterator[None]:
    """Temporarily cap size settings at ``max_bytes`` and raise count settings to ``min_counts``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _SETTINGS_LOCK:
        overrides = {
            k: min(parse_bytes(spark.conf.get(k)), limit)
            for k, limit in max_bytes.items()
        }
        overrides |= {
            k: max(int(spark.conf.get(k)), count)
            for k, count in (min_counts or {}).items()
        }
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that list up to 100 directories on the driver, or use one task per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    }


def get_file_listing_session(spark: SparkSession) -> SparkSession:
    """Return a new session with ``spark``'s config and ``get_file_listing_settings`` defaults."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (get_file_listing_settings(spark) | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
