"""Tests that an idle Python worker releases the memory used by its previous task."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa

from tallystar.llm.batches import map_batches


def test_worker_releases_freed_memory_after_task(spark):
    def get_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def allocate_memory(batches):
        list(batches)
        one_mb_arrays = [pa.repeat(1.0, 1 << 17) for _ in range(200)]
        yield {
            "pid": [os.getpid()],
            "peak": [get_rss_mb(os.getpid())],
            "used": [len(one_mb_arrays)],
        }

    [stats] = map_batches(
        spark.range(0, 1, 1, 1), allocate_memory, "pid int, peak int, used int"
    ).collect()
    assert stats.peak - get_rss_mb(stats.pid) > 0.8 * stats.used
