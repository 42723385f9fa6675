"""Readers for the four input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystar.schema import (
    CHANGE_SCHEMA,
    DELIVERY_SCHEMA,
    REPORT_SCHEMA,
    SELECTION_SCHEMA,
    to_ddl,
)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incident reports: one row per report, including duplicates."""
    return _read_table(spark, data_dir, "incident_reports", REPORT_SCHEMA)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log of report inserts, updates and deletes."""
    return _read_table(spark, data_dir, "incident_changes", CHANGE_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV deliveries awaiting ingestion: one row per file, with its binary content."""
    return _read_table(spark, data_dir, "incident_csv_files", DELIVERY_SCHEMA)


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filters: one row per selection, one array column per slicer."""
    return _read_table(spark, data_dir, "slicer_selections", SELECTION_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )
