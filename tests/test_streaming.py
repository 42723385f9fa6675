"""Test that streaming results match batch regardless of arrival order, batching or restarts."""

from __future__ import annotations

import datetime
import os
import random
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.queries.streams import stream_close_days_with_cutoff
from tallystar.sources import warehouse as storage
from tallystar.streaming import changes, reports, sinks
from tests.comparison import rows
from tests.made_up import make_df, table


def test_keyed_table_upsert_keeps_minimum_per_key_and_compacts_folders(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "FOLDERS_PER_TIER", 2)
    monkeypatch.setattr(storage, "KEPT_VERSIONS", 1)
    old_version_df = storage.Warehouse(spark, warehouse.root).replace(
        "other", spark.range(1)
    )
    warehouse.replace("other", spark.range(2))

    keyed_table = sinks.KeyedTable(warehouse, "lowest", ["key"], ["value"])
    batches = [
        [("a", 5), (None, 1)],
        [("a", 3), ("a", 4)],
        [("a", 9), ("b", 2)],
        [(None, 0)],
    ]
    for batch_id, batch in enumerate([*batches, [("b", 7)]]):
        keyed_table.upsert(make_df(spark, "key string, value int", batch), batch_id)
        warehouse.expire()
        assert len(warehouse.snapshot().paths("lowest")) <= 2
    assert rows(keyed_table.read()) == [(None, 0), ("a", 3), ("b", 2)]
    assert len(warehouse.unused_folders()) == old_version_df.count() == 1
    assert len(list(Path(warehouse.root).glob("manifests/*.json"))) == 2


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_daily_close_counts_every_change_as_on_time_or_late(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    change_log = pq.read_table(Path(data_dir, "incident_changes.parquet"))
    on_time_counts = Counter()
    total_counts = Counter()
    for _, changed_at, received_at in set(
        rows(change_log, "change_id", "changed_at", "received_at")
    ):
        total_counts[changed_at.date()] += 1
        on_time_counts[changed_at.date()] += (
            received_at.date() - changed_at.date()
        ).days <= 1
    daily_rows = stream_close_days_with_cutoff(spark, data_dir).collect()
    assert {
        row.day: row.n_changes + row.n_too_late for row in daily_rows
    } == total_counts
    assert all(
        row.n_changes == on_time_counts[row.day] for row in daily_rows if row.is_final
    )
