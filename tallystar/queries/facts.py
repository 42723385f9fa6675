"""Jobs that build individual fact tables and extracts at the same grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans import build, facts, reports
from tallystar.plans.dimensions import GROUP_COLUMNS
from tallystar.plans.facts import (
    COUNTRY_CARD_COLUMNS,
    GROUP_CARD_COLUMNS,
    WEAPON_COLUMNS,
)
from tallystar.plans.star import MAIN_FACT
from tallystar.queries.inputs import open_warehouse, load_star
from tallystar.schema import ATTACK_TYPES, CODE_COLUMNS
from tallystar.sources.scratch import checkpoint
from tallystar.sources.tables import read_reports


def fact_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main fact table, with labels and place names replaced by dimension keys."""
    # Checkpointing preserves row order; reading the written files back would require another sort.
    fact_df = checkpoint(build.main_fact_alone(read_reports(spark, data_dir)))
    with open_warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace(MAIN_FACT, fact_df, facts.year_partition_key())
    return fact_df


def bridge_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three attack slots into one row per incident and attack type."""
    star = load_star(
        spark, data_dir, "incident_id", "country_id", "city", *ATTACK_TYPES.slot_ids
    )
    return star["bridge_attack_types"]


def bridge_weapon_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's weapon bridge, where a second weapon requires a second attack type."""
    star = load_star(
        spark, data_dir, "city", *WEAPON_COLUMNS, "weap_detail", *ATTACK_TYPES.slot_ids
    )
    return star["bridge_weapon_types"]


def bridge_incident_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected weapon bridge, which includes all second weapons and the incident id."""
    star = load_star(
        spark, data_dir, "incident_id", "country_id", *WEAPON_COLUMNS, "weap_detail"
    )
    return facts.build_incident_weapon_bridge(star[MAIN_FACT])


def fact_deadliest_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's deadliest incident as shown on the dashboard, placeholders included."""
    return load_star(spark, data_dir, *COUNTRY_CARD_COLUMNS)[
        "fact_deadliest_by_country"
    ]


def fact_deadliest_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's deadliest incident."""
    star = load_star(
        spark, data_dir, "incident_id", *GROUP_CARD_COLUMNS, *GROUP_COLUMNS
    )
    return star["fact_deadliest_by_group"]


def deadliest_by_country_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's deadliest incident, even if the dashboard card excludes it."""
    columns = ("incident_id", "country_id", "date", "city", "group_name", "n_kills")
    star = load_star(spark, data_dir, *columns, "attack_type_id", "weap_type1_id")
    return facts.get_deadliest_by_country_complete(star.incidents)


def deadliest_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries and all groups by the number of deaths in their deadliest incident."""
    return reports.deadliest_leaderboards(
        load_star(spark, data_dir, *COUNTRY_CARD_COLUMNS)
    )


def labelled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one labelled row per incident."""
    columns = ("incident_id", "date", "state", "city")
    star = load_star(spark, data_dir, *columns, *GROUP_COLUMNS, *CODE_COLUMNS)
    return reports.denormalize_incidents(star)
