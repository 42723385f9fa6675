"""Jobs that compute approximate aggregates and samples directly from the raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import estimates
from tallystar.queries.inputs import open_warehouse
from tallystar.sources import csv
from tallystar.sources.scratch import materialize, new_scratch_path
from tallystar.sources.tables import read_reports


def approx_distinct_cities_and_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per region and year, and estimate distinct city and group counts from them."""
    sketches = estimates.name_sketches(read_reports(spark, data_dir))
    stored_df = open_warehouse(spark, output_dir).replace("name_sketches", sketches)
    return estimates.estimate_distinct_names(stored_df)


def approx_casualty_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of deaths and injuries per attack type."""
    return estimates.estimate_casualty_percentiles(read_reports(spark, data_dir))


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently reported cities in a single pass with bounded memory."""
    return estimates.estimate_frequent_cities(read_reports(spark, data_dir))


def sample_reports_for_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample 20 random reports per country and write them as CSV to a new directory."""
    columns = ("src_row_id", "country_id", "year", "city", "n_kills")
    reports = read_reports(spark, data_dir).select(*columns)
    sample = materialize(estimates.sample_by_country(reports), "sample")
    sample.write.csv(
        output_dir or new_scratch_path(spark, "sample"),
        header=True,
        **csv.WRITE_OPTIONS,
    )
    return sample
