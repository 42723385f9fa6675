"""Streaming jobs that replay the stored input tables.

The input arrives in batches, and each job stops and resumes from its checkpoint between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.cleaning import IDENTIFYING_COLUMNS
from tallystar.plans.dimensions import GROUP_COLUMNS
from tallystar.plans.ingest import RAW_TABLE
from tallystar.queries.inputs import open_warehouse, load_star
from tallystar.sources.csv import place_files
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.tables import read_changes, read_deliveries, read_reports
from tallystar.streaming import changes, reports
from tallystar.streaming.sources import replay, waves

_CHANGE_METADATA_COLUMNS = (
    "change_id",
    "change_type",
    "changed_at",
    "received_at",
    "src_row_id",
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a directory for CSV files and append valid records to the raw table exactly once."""
    warehouse = open_warehouse(spark, output_dir)
    landing_dir = new_scratch_path(spark, "deliveries")
    for batch in waves(read_deliveries(spark, data_dir), "file_id"):
        place_files(batch, landing_dir)
        reports.ingest_csv(landing_dir, warehouse).awaitTermination()
    return warehouse.read(RAW_TABLE)


def stream_dedup_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the report stream to one row per incident, however late duplicates arrive."""
    warehouse = open_warehouse(spark, output_dir)
    source_df = read_reports(spark, data_dir)
    replay(
        source_df, "src_row_id", lambda stream: reports.deduplicate(stream, warehouse)
    )
    return warehouse.read(reports.DISTINCT_REPORTS)


def stream_country_year_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain incident and death totals per country and year from the report stream."""
    warehouse = open_warehouse(spark, output_dir)
    source_df = read_reports(spark, data_dir).select(*IDENTIFYING_COLUMNS)
    replay(
        source_df,
        "src_row_id",
        lambda stream: reports.aggregate_by_country_year(stream, warehouse),
    )
    return reports.get_country_year_table(warehouse).read()


def stream_deadliest_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each group's deadliest incident from the report stream."""
    warehouse = open_warehouse(spark, output_dir)
    source_df = read_reports(spark, data_dir).select(*reports.DEADLIEST_INPUT_COLUMNS)
    replay(
        source_df,
        "src_row_id",
        lambda stream: reports.track_deadliest_by_group(stream, warehouse),
    )
    return reports.get_deadliest_by_group_table(warehouse).read()


def stream_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each changed report from the change stream."""
    warehouse = open_warehouse(spark, output_dir)
    payload_columns = ("country_id", "city", "group_name", "n_kills")
    source_df = read_changes(spark, data_dir).select(
        *_CHANGE_METADATA_COLUMNS, *payload_columns
    )
    replay(
        source_df,
        "received_at",
        lambda stream: changes.apply_changes(stream, warehouse),
    )
    latest_df = changes.get_latest_change_table(warehouse).read()
    return latest_df.select(
        "src_row_id", "change_id", "changed_at", "deleted", *payload_columns
    )


def stream_attach_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich changes with state, city and group dimension keys, and flag unmatched names."""
    warehouse = open_warehouse(spark, output_dir)
    star = load_star(spark, data_dir, "state", "city", *GROUP_COLUMNS)
    warehouse.publish(star.tables([table for table, _ in changes.NAME_KEYS.values()]))
    source_df = read_changes(spark, data_dir).select(
        *_CHANGE_METADATA_COLUMNS, *changes.NAME_KEYS
    )
    replay(
        source_df,
        "received_at",
        lambda stream: changes.attach_dimension_keys(stream, warehouse),
    )
    return warehouse.read(changes.KEYED_CHANGES)


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the changes made each hour, and how many of them arrive late."""
    warehouse = open_warehouse(spark, output_dir)
    source_df = read_changes(spark, data_dir).select(*_CHANGE_METADATA_COLUMNS)
    replay(
        source_df, "received_at", lambda stream: changes.count_hourly(stream, warehouse)
    )
    return changes.get_hourly_counts_table(warehouse).read()


def stream_close_days_with_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Finalize daily change counts after a one-day grace period, and count later arrivals."""
    warehouse = open_warehouse(spark, output_dir)
    source_df = read_changes(spark, data_dir).select(*_CHANGE_METADATA_COLUMNS)
    replay(
        source_df,
        "received_at",
        lambda stream: changes.finalize_daily_counts(stream, warehouse),
    )
    return changes.read_daily_counts(warehouse)
