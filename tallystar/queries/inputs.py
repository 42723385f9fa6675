"""Shared input and output helpers for the predefined jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.cleaning import clean_reports
from tallystar.plans.star import StarSchema
from tallystar.sources.csv import place_files
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.tables import read_deliveries, read_reports
from tallystar.sources.warehouse import Warehouse


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned incidents without materializing them, for jobs that read them once."""
    return clean_reports(read_reports(spark, data_dir))


def load_star(spark: SparkSession, data_dir: str, *columns: str) -> StarSchema:
    """Build a temporary star schema over ``columns``, for jobs that read incidents repeatedly."""
    return StarSchema.from_reports(read_reports(spark, data_dir), columns)


def stage_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Write each delivery as a CSV file in a new staging directory and return its path."""
    staging_dir = new_scratch_path(spark, "deliveries")
    place_files(read_deliveries(spark, data_dir), staging_dir)
    return staging_dir


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse at ``output_dir``, or an empty one in scratch space if unset."""
    return Warehouse(spark, resolve_output_dir(spark, output_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if unset."""
    return output_dir or new_scratch_path(spark, "output")
