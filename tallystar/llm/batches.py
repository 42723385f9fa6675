"""Run numpy code over a DataFrame in chunks of bounded byte size."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.sources.sizes import estimate_size_bytes

# A task's working memory is a small multiple of this, or of the size of its longest text.
CHUNK_BYTES = 2 << 20

# Below this many stored bytes per core, a scan has too few splits to keep all cores busy.
_BYTES_PER_CORE = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnBatch = Mapping[str, object]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows bounded by ``text`` size, producing ``schema`` columns."""
    return map_text_partitions(
        df, lambda chunks: map(func, chunks), schema, chunk_bytes
    )


def map_text_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_text_chunks``, but ``func`` can keep state across the chunks of a partition."""
    return map_batches(
        repartition_if_small(df),
        lambda batches: func(_iter_chunks(batches, chunk_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.Table]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Group by a bigint ``key`` and pass ``func`` an iterator over the complete groups.

    Unlike ``applyInArrow``, this sends many small groups per batch. Callers must bound group size.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped, lambda batches: func(_iter_groups(batches, key)), schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values.

    Unless already set on the session, the Arrow batch size is lowered to a few chunks, because an
    executor holds several off-heap copies of each batch.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, str(2 * CHUNK_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _disable_huge_pages()
        with _shared_memory_pool():
            yield from (
                pa.RecordBatch.from_pydict(cols, arrow_schema) for cols in func(batches)
            )

    return df.mapInArrow(process_partition, spark_schema)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _BYTES_PER_CORE
        else df
    )


def _disable_huge_pages() -> None:
    """Disable numpy huge pages: chunk arrays are too short-lived to amortise the page faults."""
    np._core.multiarray._set_madvise_hugepage(False)


@contextmanager
def _shared_memory_pool() -> Iterator[None]:
    """Make Arrow share the system allocator with numpy, and release unused memory on exit.

    Spark reuses Python workers across tasks. Without this, each allocator would retain its peak
    allocation, even while the executor runs stages that do not use Python.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        # release_unused() acts on the current default pool, whichever pool it is called on.
        pa.system_memory_pool().release_unused()
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from _split_by_label(batch, (np.cumsum(sizes) - sizes) // chunk_bytes)


def _iter_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    runs = (
        run
        for batch in batches
        for run in _split_by_label(batch, batch[key].to_numpy())
    )
    for _, group_batches in itertools.groupby(runs, lambda run: run[key][0].as_py()):
        yield pa.Table.from_batches(group_batches)


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    split_points = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    for start, end in itertools.pairwise([0, *split_points.tolist(), len(labels)]):
        if end > start:
            yield batch.slice(start, end - start)
