"""Approximate corpus-wide frequency counts using a fixed-size sketch.

Duplicate detection uses these counts only to process rare items first, so hash collisions affect
run time but never the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.batches import ColumnBatch, map_batches, map_text_partitions

COUNTER_BITS = 20
MAX_LEVEL = 31

_COUNTERS_PER_PAGE = 1 << 14
_PAGE_SCHEMA = "page int, counters binary"


def counter_index(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to its counter index."""
    return (hashes >> (64 - COUNTER_BITS)).view(np.int64)


def count_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], Iterable[tuple[int, np.ndarray]]],
    tables: int = 1,
) -> np.ndarray:
    """Count hash occurrences and return an array with ``tables`` rows of counters.

    ``hash_fn`` yields (table index, hashes) pairs for a batch of texts. Each task counts its own
    partition. The partial counts are summed by page on the executors, so only the final totals are
    collected to the driver.
    """

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        counters = np.zeros((tables, 1 << COUNTER_BITS), np.int64)
        for chunk in chunks:
            for table_index, hashes in hash_fn(chunk["text"]):
                np.add.at(counters[table_index], counter_index(hashes), 1)
        yield _compress_pages(dict(enumerate(counters.reshape(-1, _COUNTERS_PER_PAGE))))

    partial_counts = map_text_partitions(
        texts.select("text"), count_partition, _PAGE_SCHEMA
    )
    totals = np.zeros((tables, 1 << COUNTER_BITS), np.int64)
    for page, counters in map_batches(
        partial_counts.repartition("page"), _sum_pages, _PAGE_SCHEMA
    ).collect():
        totals.reshape(-1, _COUNTERS_PER_PAGE)[page] = _decompress_page(counters)
    return totals


def frequency_levels(counters: np.ndarray) -> np.ndarray:
    """Return the bit length of each count's excess over the collision noise floor, or 0 if none."""
    noise_floor = max(np.quantile(counters, 0.9), 4)
    bit_lengths = np.ceil(np.log2(1 + np.maximum(counters - noise_floor, 0)))
    return np.minimum(bit_lengths, MAX_LEVEL).astype(np.uint8)


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    pages = defaultdict(int)
    for batch in batches:
        for page, counters in zip(batch["page"].to_pylist(), batch["counters"]):
            pages[page] = pages[page] + _decompress_page(counters.as_py())
    yield _compress_pages(pages)


def _compress_pages(pages: dict[int, np.ndarray]) -> ColumnBatch:
    nonzero_pages = [page for page, counters in pages.items() if counters.any()]
    compressed = [
        pa.compress(pages[page], "zstd", asbytes=True) for page in nonzero_pages
    ]
    return {"page": nonzero_pages, "counters": compressed}


def _decompress_page(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, _COUNTERS_PER_PAGE * 8, "zstd"), np.int64
    )
