"""Jobs that ingest CSV deliveries and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.incidents import has_country_and_region
from tallystar.operators.cleaning import nullify_placeholders
from tallystar.plans import ingest
from tallystar.queries.inputs import (
    stage_deliveries,
    open_warehouse,
    resolve_output_dir,
)
from tallystar.schema import REPORT_SCHEMA, RAW_ONLY_COLUMNS, UNKNOWN
from tallystar.sources import csv
from tallystar.sources.tables import read_changes, read_deliveries, read_reports

DEATH_COUNT_SCHEMA = {
    "src_row_id": "bigint",
    "change_id": "bigint",
    "changed_at": "timestamp",
    "year": "int",
    "country_id": "int",
    "n_kills": "bigint",
    "note": "string",
}


def export_csv_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the Latin-1 CSV deliveries into one typed Parquet table, excluding bad records."""
    output_dir = resolve_output_dir(spark, output_dir)
    return ingest.export_csv(spark, stage_deliveries(spark, data_dir), output_dir)


def export_csv_with_inferred_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the deliveries with an inferred schema; columns with unparsable values stay text."""
    staging_dir = stage_deliveries(spark, data_dir)
    column_types = csv.inferred_types(spark, staging_dir)
    return ingest.export_csv(
        spark, staging_dir, resolve_output_dir(spark, output_dir), column_types
    )


def import_csv_to_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivery into the raw table exactly once and return its record counts."""
    import_log = ingest.import_csv(
        stage_deliveries(spark, data_dir), open_warehouse(spark, output_dir)
    )
    file_names = read_deliveries(spark, data_dir).select("file_id", "file_name")
    return file_names.join(import_log.drop("file"), "file_id")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each CSV column from its values."""
    records = csv.read_folder(spark, stage_deliveries(spark, data_dir))
    return csv.value_kinds(records, list(REPORT_SCHEMA))


def snapshot_and_replace_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the raw reports to a new table, then overwrite it with a cleaned version of itself."""
    warehouse = open_warehouse(spark, output_dir)
    table_name = "working_reports"
    with warehouse.transaction() as transaction:
        transaction.create(table_name, read_reports(spark, data_dir))
    valid_df = (
        warehouse.read(table_name)
        .filter(has_country_and_region())
        .drop(*RAW_ONLY_COLUMNS)
    )
    return warehouse.replace(
        table_name, nullify_placeholders(valid_df, ["state", "city"], UNKNOWN)
    )


def append_column_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append death counts from reports and changes to one table, each with a subset of columns."""
    warehouse = open_warehouse(spark, output_dir)
    table_name = "death_counts"
    with warehouse.transaction() as transaction:
        transaction.declare(table_name, DEATH_COUNT_SCHEMA)
    for df in (
        read_reports(spark, data_dir).select(
            "src_row_id", "year", "country_id", "n_kills"
        ),
        read_changes(spark, data_dir).select(
            "change_id", "changed_at", "n_kills", "src_row_id"
        ),
    ):
        with warehouse.transaction() as transaction:
            transaction.append(table_name, df)
    return warehouse.read(table_name)
