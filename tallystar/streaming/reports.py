"""Streaming jobs over incoming reports. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from tallystar.plans import cleaning, ingest
from tallystar.plans.cleaning import REPORT_KEY
from tallystar.plans.reports import aggregate_by_year
from tallystar.schema import DUPLICATE_KEY
from tallystar.sources import csv
from tallystar.sources.warehouse import Transaction, Warehouse
from tallystar.streaming import sinks
from tallystar.streaming.repeats import deduplicate_stream

DISTINCT_REPORTS = "distinct_reports"
UNDATED_REPORTS = "undated_reports"

# Columns stored for each group's deadliest incident, and the report columns needed to find it.
DEADLIEST_OUTPUT_COLUMNS = (
    "group_name",
    "src_row_id",
    "date",
    "country_id",
    "n_kills",
    "summary",
)
DEADLIEST_INPUT_COLUMNS = (
    *("year", "month", "day", "region_id"),
    *(column for column in DEADLIEST_OUTPUT_COLUMNS if column != "date"),
)


def ingest_csv(
    input_dir: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append the records of new CSV files under ``input_dir`` to the raw table.

    Each batch of new files is read with the raw schema and validated as in ``import_csv``. Both
    share one ingestion log, so replayed batches and previously imported files are not loaded twice.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest.load_files(batch_df, warehouse)

    ingest.declare_tables(warehouse)
    new_files_df = csv.watch_files(warehouse.spark, input_dir, ingest.FILES_PER_COMMIT)
    return sinks.start(new_files_df, load_batch, warehouse, ingest.RAW_TABLE, interval)


def deduplicate(
    reports_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each deduplication key to ``distinct_reports``.

    Reports with an invalid date have no such key and are quarantined in ``undated_reports``.
    """
    dedup_key = coalesce(REPORT_KEY, col("src_row_id").cast("string").cast("binary"))
    keyed_df = cleaning.add_date_and_report_key(reports_df).withColumn(
        REPORT_KEY, dedup_key
    )
    is_undated = cleaning.has_impossible_date()
    # Only quarantined reports are stored in full, so null the others' non-key columns pre-shuffle.
    non_key_cols = {
        c: when(is_undated, col(c))
        for c in reports_df.columns
        if c not in DUPLICATE_KEY
    }
    deduplicated_df = deduplicate_stream(keyed_df.withColumns(non_key_cols), REPORT_KEY)
    destination = when(is_undated, UNDATED_REPORTS).otherwise(DISTINCT_REPORTS)
    table_columns = {
        DISTINCT_REPORTS: DUPLICATE_KEY,
        UNDATED_REPORTS: reports_df.columns,
    }

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.distribute(batch_df, destination, table_columns)

    write_batch = sinks.create_idempotent_writer(
        warehouse, DISTINCT_REPORTS, append_batch
    )
    return sinks.start(
        deduplicated_df, write_batch, warehouse, DISTINCT_REPORTS, interval
    )


def get_country_year_table(warehouse: Warehouse) -> sinks.KeyedTable:
    """Return the table maintained by ``aggregate_by_country_year``."""
    return sinks.get_totals_table(
        warehouse, "country_year_totals", ["country_id", "year"]
    )


def aggregate_by_country_year(
    reports_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain incident and death totals per country and year, counting each incident once."""
    keyed_df = cleaning.add_report_key(cleaning.filter_valid_reports(reports_df))
    projected_df = keyed_df.select(REPORT_KEY, "country_id", "date", "n_kills")
    totals_df = aggregate_by_year(
        deduplicate_stream(projected_df, REPORT_KEY), "country_id"
    )
    table = get_country_year_table(warehouse)
    return sinks.start(totals_df, table.upsert, warehouse, table.name, interval)


def get_deadliest_by_group_table(warehouse: Warehouse) -> sinks.KeyedTable:
    """Return the table maintained by ``track_deadliest_by_group``."""
    order = ["-n_kills", *cleaning.INCIDENT_SORT_COLUMNS]
    return sinks.KeyedTable(warehouse, "deadliest_by_group", ["group_name"], order)


def track_deadliest_by_group(
    reports_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the deadliest incident for each group.

    A duplicate never ranks above the original report, so the job needs no streaming state.
    """
    candidates_df = cleaning.filter_valid_reports(reports_df).select(
        *DEADLIEST_OUTPUT_COLUMNS
    )
    table = get_deadliest_by_group_table(warehouse)
    return sinks.start(candidates_df, table.upsert, warehouse, table.name, interval)
