"""Data quality checks for the raw reports and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import checks, facts
from tallystar.plans.dimensions import GROUP_COLUMNS
from tallystar.queries.inputs import load_incidents, load_star
from tallystar.schema import ATTACK_TYPES, CODE_COLUMNS
from tallystar.sources.tables import read_reports

_DIMENSION_COLUMNS = ("date", "state", "city", *GROUP_COLUMNS, *CODE_COLUMNS)


def profile_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, placeholder and distinct values in every column of the raw reports."""
    return checks.profile_reports(read_reports(spark, data_dir))


def check_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple labels, and labels with multiple codes, in the raw reports."""
    return checks.find_label_conflicts(read_reports(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the working table and keyed dimensions have unique, non-null primary keys."""
    return checks.primary_keys(
        load_star(spark, data_dir, "incident_id", *_DIMENSION_COLUMNS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each foreign key in a fact row matches exactly one dimension row."""
    return checks.foreign_keys(load_star(spark, data_dir, *_DIMENSION_COLUMNS))


def check_group_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the group dimension id that each group name in the working table maps to."""
    return checks.group_mapping(load_star(spark, data_dir, *GROUP_COLUMNS)).orderBy(
        "group_name_id"
    )


def check_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the group dimension's ids and totals against the working table."""
    return checks.group_totals(load_star(spark, data_dir, *GROUP_COLUMNS)).orderBy(
        "group_name_id"
    )


def check_bridge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the attack bridge table has one row per non-null attack slot."""
    incidents = load_star(spark, data_dir, *ATTACK_TYPES.slot_ids).incidents
    return checks.bridge_count(
        incidents, facts.explode_attack_slots(incidents, carry=[])
    )


def check_residual_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-counted incidents that cleaning made identical only after deduplication."""
    return checks.find_residual_duplicates(load_incidents(spark, data_dir))


def check_shared_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state and city names that share a single dimension id across multiple countries."""
    return checks.find_ambiguous_place_names(load_incidents(spark, data_dir))


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incident coordinates that are invalid or far from their city, and suggest fixes."""
    columns = ("src_row_id", "country_id", "state", "city", "latitude", "longitude")
    return checks.find_suspect_coordinates(
        load_star(spark, data_dir, *columns).incidents
    )


def reconcile_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's yearly totals with those computed from the working table."""
    star = load_star(spark, data_dir, "country_id", "date", "year", "n_kills")
    return checks.check_dashboard_totals(star)
