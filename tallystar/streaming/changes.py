"""Streaming jobs over the change log, which has late, out-of-order and duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    expr,
    lit,
    now,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import to_utc_date
from tallystar.functions.incidents import is_delete
from tallystar.operators.cleaning import nullify_placeholders
from tallystar.operators.joins import no_hot_keys, sparse_lookup, star_join
from tallystar.schema import UNKNOWN
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Transaction, Warehouse
from tallystar.streaming import sinks
from tallystar.streaming.repeats import deduplicate_stream

KEYED_CHANGES = "keyed_changes"
CLOSED_DAYS = "closed_days"
DAILY_CHANGES = "daily_changes"
COUNTED_CHANGES = "counted_changes"

# Maps each name column of a change to its dimension table and that table's surrogate key.
NAME_KEYS = {
    "state": ("dim_states", "state_id"),
    "city": ("dim_cities", "city_id"),
    "group_name": ("dim_groups", "group_name_id"),
}

_DAILY_COUNTS_SCHEMA = {
    "day": "date",
    "is_final": "boolean",
    "n_changes": "bigint",
    "n_deletes": "bigint",
    "n_too_late": "bigint",
}


def get_latest_change_table(warehouse: Warehouse) -> sinks.KeyedTable:
    """Return the table maintained by ``apply_changes``."""
    latest_first = ["-changed_at", "-change_id"]
    return sinks.KeyedTable(warehouse, "latest_changes", ["src_row_id"], latest_first)


def apply_changes(
    changes_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest change for each report.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore the report.
    """
    table = get_latest_change_table(warehouse)
    flagged_df = changes_df.withColumn("deleted", is_delete())
    return sinks.start(flagged_df, table.upsert, warehouse, table.name, interval)


def attach_dimension_keys(
    changes_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each upsert exactly once, with its dimension keys and a flag for unmatched names.

    Keys are looked up in a snapshot of the dimension tables taken when the job starts.
    """
    snapshot = warehouse.snapshot()
    dimensions = {
        c: snapshot.read(table).select(c, key) for c, (table, key) in NAME_KEYS.items()
    }
    keys = [key for _, key in NAME_KEYS.values()]
    unmatched = [
        f"{name} IS NOT NULL AND {key} IS NULL" for name, (_, key) in NAME_KEYS.items()
    ]
    has_new_name = expr(" OR ".join(unmatched)).alias("has_new_name")
    output_cols = ["change_id", "src_row_id", *keys, has_new_name]

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            transaction.append(
                KEYED_CHANGES, star_join(batch_df, dimensions).select(*output_cols)
            )
        finally:
            batch_df.unpersist()

    upserts_df = changes_df.filter(~is_delete()).select(
        "change_id", "src_row_id", *NAME_KEYS
    )
    cleaned_df = nullify_placeholders(
        deduplicate_stream(upserts_df, "change_id"), ["state", "city"], UNKNOWN
    )
    write_batch = sinks.create_idempotent_writer(warehouse, KEYED_CHANGES, append_batch)
    return sinks.start(cleaned_df, write_batch, warehouse, KEYED_CHANGES, interval)


def get_hourly_counts_table(warehouse: Warehouse) -> sinks.KeyedTable:
    """Return the table maintained by ``count_hourly``."""
    return sinks.get_totals_table(warehouse, "hourly_changes", ["hour_start"])


def count_hourly(
    changes_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count changes per UTC hour of event time. Late data always updates its window."""
    events_df = changes_df.select(
        "change_id", "change_type", "changed_at", "received_at"
    )
    is_late = unix_micros("received_at") - unix_micros("changed_at") > 3_600_000_000
    hourly_df = (
        deduplicate_stream(events_df, "change_id")
        .groupBy(window("changed_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            *_change_count_aggregates(),
            count_if(is_late).alias("n_late"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    table = get_hourly_counts_table(warehouse)
    return sinks.start(hourly_df, table.upsert, warehouse, table.name, interval)


def finalize_daily_counts(
    changes_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    grace_days: int = 1,
    max_delay_days: int = 30,
) -> StreamingQuery:
    """Publish the final change count for each UTC day, ``grace_days`` after the day ends.

    Each distinct change is counted once: as too late if it was received after the grace period or
    its day is already finalized, and as on time otherwise. A day is finalized when a batch contains
    a change received after that day's grace period, and its counts are then immutable. A change
    with a future ``received_at``, or delayed by more than ``max_delay_days``, is counted as usual
    but never finalizes a day.

    No state is held in memory between batches, and no watermark drops rows. Duplicates are detected
    against a table of processed IDs, from which each batch reads only its own date range.
    """

    def update_counts(transaction: Transaction, batch_df: DataFrame) -> None:
        new_df = materialize(_filter_new_changes(transaction, batch_df), "new-changes")
        ids_df = new_df.select("day", "change_id").sortWithinPartitions("day")
        transaction.append(COUNTED_CHANGES, ids_df)
        has_valid_time = (col("delay") <= max_delay_days) & (
            col("received_at") <= now()
        )
        [latest_date] = (
            new_df.filter(has_valid_time).agg(to_utc_date(F.max("received_at"))).first()
        )

        transaction.declare(DAILY_CHANGES, _DAILY_COUNTS_SCHEMA, exist_ok=True)
        existing_df = transaction.read(DAILY_CHANGES)
        on_time = (col("delay") <= grace_days) & expr("is_final IS NOT TRUE")
        increments = (
            flag.cast("bigint") for flag in (on_time, on_time & is_delete(), ~on_time)
        )
        updates_df = new_df.join(existing_df, "day", "left").select(
            "day", lit(False), *increments
        )
        grace_expired = date_add("day", grace_days) < lit(latest_date).cast("date")
        is_final = (
            (F.max("is_final") | grace_expired).eqNullSafe(True).alias("is_final")
        )
        sums = (F.sum(name).alias(name) for name in existing_df.columns[2:])
        transaction.replace(
            DAILY_CHANGES,
            existing_df.union(updates_df).groupBy("day").agg(is_final, *sums),
        )
        finalized_df = transaction.read(DAILY_CHANGES).filter("is_final")
        transaction.replace(
            CLOSED_DAYS, finalized_df.select("day", "n_changes", "n_deletes")
        )

    day = to_utc_date(col("changed_at")).alias("day")
    delay = date_diff(to_utc_date(col("received_at")), day).alias("delay")
    events_df = changes_df.select("change_id", "change_type", "received_at", day, delay)
    write_batch = sinks.create_idempotent_writer(
        warehouse, DAILY_CHANGES, update_counts
    )
    return sinks.start(events_df, write_batch, warehouse, DAILY_CHANGES, interval)


def read_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Read the daily counts written by ``finalize_daily_counts``, with their ``is_final`` flag."""
    return warehouse.read(DAILY_CHANGES)


def _filter_new_changes(transaction: Transaction, batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch and drop the changes already processed by earlier batches."""
    if COUNTED_CHANGES not in transaction:
        return batch_df.distinct()
    incoming_df = materialize(batch_df.distinct(), "offered-changes")
    min_day, max_day = incoming_df.agg(F.min("day"), F.max("day")).first()
    processed_df = transaction.read(COUNTED_CHANGES).filter(
        col("day").between(min_day, max_day)
    )
    ids_df = incoming_df.select("change_id")
    duplicates_df = sparse_lookup(
        processed_df, ids_df, ["change_id"], "left_semi", hot=no_hot_keys
    )
    return incoming_df.join(duplicates_df, "change_id", "left_anti")


def _change_count_aggregates() -> list[Column]:
    return [count("*").alias("n_changes"), count_if(is_delete()).alias("n_deletes")]
