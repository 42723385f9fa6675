"""Jobs that clean the raw reports and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.cleaning import repair_date_parts
from tallystar.plans import build, cleaning
from tallystar.queries.inputs import open_warehouse
from tallystar.schema import INCIDENT_COLUMNS
from tallystar.sources.tables import read_reports


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the working table: one row per incident, with a date, location and id."""
    warehouse = open_warehouse(spark, output_dir)
    incidents = build.store_working_table(
        read_reports(spark, data_dir), warehouse, unique_ids=True
    )
    return incidents.select(*INCIDENT_COLUMNS)


def repair_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's date and classify it as exact, repaired, missing or impossible."""
    dated_df = cleaning.add_report_date(read_reports(spark, data_dir))
    repaired_df = repair_date_parts(dated_df, ["month", "day"])
    return repaired_df.selectExpr(
        "src_row_id", "month", "day", "date", "date_status AS status"
    )


def rejected_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reports rejected during cleaning and return the rejection reason for each."""
    rejected_df = cleaning.rejected_reports(read_reports(spark, data_dir))
    stored_df = open_warehouse(spark, output_dir).replace(
        "rejected_reports", rejected_df
    )
    return stored_df.select("src_row_id", "reason", "duplicate_of", "n_same_key")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule changes or removes."""
    return cleaning.cleaning_audit(read_reports(spark, data_dir))
