"""DataFrame size estimates from query plan statistics, and task sizing based on them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import temporary_bounds, temporary_defaults

_TARGET_BYTES_PER_TASK = 128 << 20
_LARGE_FILE_BYTES = 1 << 30

# Maximum ratio of shuffle size to input size when keys are exploded.
_SHUFFLE_EXPANSION_FACTOR = 2

# Reports expand to about 16x their Parquet size in a sort, so a split this size sorts in memory.
SPLIT_BYTES = 24 << 20

# Input size per task when each row explodes into ten or more keys to count or sort.
FAN_OUT_BYTES = 8 << 20

# Tables up to this size, such as code lists, are broadcast even if auto-broadcast is disabled.
TINY_BYTES = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate ``df``'s size from its files and selected columns. Joins greatly inflate it."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def is_storage_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain storage scan, which makes its size estimate reliable."""
    plan = _get_optimized_plan(df)
    return (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table is tiny, or known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(table) <= max(threshold, TINY_BYTES)


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a task count that uses all cores and limits the input size per task."""
    return max(
        spark.sparkContext.defaultParallelism, size_bytes // _TARGET_BYTES_PER_TASK
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count for ``df``, capped in case its size estimate is inflated."""
    spark = df.sparkSession
    return min(
        estimate_task_count(spark, estimate_size_bytes(df)),
        get_shuffle_partitions(spark),
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at ``SPLIT_BYTES`` for scans that run in the ``with`` block.

    File splits also stay deterministic, even if executors are added or removed.
    """
    pinned_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with (
        temporary_bounds(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}),
        temporary_defaults(spark, pinned_conf),
    ):
        yield


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Make jobs over ``df`` in the ``with`` block scale by task count rather than task size.

    Spark sizes tasks by compressed bytes, a poor predictor of memory use once rows are exploded.
    Both scan and shuffle partitions are limited to about ``FAN_OUT_BYTES``.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    # Cap the estimate: joins inflate it, and sources that are not file-based have no known size.
    size_bytes = min(estimate_size_bytes(df), len(df.inputFiles()) * _LARGE_FILE_BYTES)
    min_counts = {
        "spark.sql.shuffle.partitions": _SHUFFLE_EXPANSION_FACTOR
        * size_bytes
        // FAN_OUT_BYTES
    }
    with temporary_bounds(
        df.sparkSession, dict.fromkeys(size_keys, FAN_OUT_BYTES), min_counts
    ):
        yield


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
