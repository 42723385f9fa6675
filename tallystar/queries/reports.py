"""Aggregate reports over all incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import reports
from tallystar.plans.dimensions import GROUP_COLUMNS
from tallystar.queries.inputs import load_incidents, open_warehouse, load_star


def report_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by incident count."""
    return reports.get_top_countries(load_incidents(spark, data_dir))


def report_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two known groups by incident count."""
    return reports.get_top_groups(load_star(spark, data_dir, *GROUP_COLUMNS))


def report_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents and deaths by city, worldwide and within each country."""
    return reports.aggregate_by_city(load_incidents(spark, data_dir))


def report_group_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents and deaths by group and year."""
    return reports.aggregate_by_year(load_incidents(spark, data_dir), "group_name")


def report_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly incidents per country, with year-over-year change, running total and rank."""
    return reports.compute_country_trends(load_incidents(spark, data_dir))


def report_place_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals at the world, region, country, state and city levels."""
    return reports.rollup_totals(load_incidents(spark, data_dir))


def report_slicer_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of totals by year, region, attack type and target type to the warehouse."""
    cube = reports.slicer_cube(load_incidents(spark, data_dir))
    return open_warehouse(spark, output_dir).replace("slicer_cube", cube)


def report_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents into one-degree grid cells for a world map."""
    return reports.map_cells(load_incidents(spark, data_dir))


def report_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate property damage by country and extent, with the median of the known values."""
    return reports.aggregate_property_damage(load_incidents(spark, data_dir))


def report_hostage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's hostage-taking outcomes, alongside the rate across all groups."""
    return reports.hostage_outcomes(load_incidents(spark, data_dir))
