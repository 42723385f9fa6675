"""Jobs that compute dashboard pages, measures and charts for all saved selections at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.operators.joins import union_all
from tallystar.plans import cards, pages, reports
from tallystar.plans.dimensions import GROUP_COLUMNS
from tallystar.plans.facts import (
    COUNTRY_CARD_COLUMNS,
    GROUP_CARD_COLUMNS,
    WEAPON_COLUMNS,
)
from tallystar.plans.measures import MEASURE_INPUT_COLUMNS, Measures
from tallystar.plans.slicers import SLICER_INPUT_COLUMNS, Slicers
from tallystar.plans.star import StarSchema
from tallystar.queries.inputs import open_warehouse, load_star
from tallystar.schema import ATTACK_TYPES, COUNTRIES, TARGET_TYPES, WEAPON_TYPES
from tallystar.sources.tables import read_selections


def global_view_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the global page: all headline measures for each saved selection."""
    star = load_star(spark, data_dir, *SLICER_INPUT_COLUMNS, *MEASURE_INPUT_COLUMNS)
    tables = pages.global_page(star, read_selections(spark, data_dir))
    return open_warehouse(spark, output_dir).publish(tables).read("global_page")


def country_view_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country page for each country: totals, rank, card and chart data."""
    tables = pages.country_page(load_star(spark, data_dir, *COUNTRY_CARD_COLUMNS))
    return open_warehouse(spark, output_dir).publish(tables).read("country_page")


def group_view_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the group page for each group: totals, ranks, main country, card and chart data."""
    tables = pages.group_page(
        load_star(spark, data_dir, *GROUP_COLUMNS, *GROUP_CARD_COLUMNS)
    )
    return open_warehouse(spark, output_dir).publish(tables).read("group_page")


def selected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incidents that match each saved selection."""
    star, slicers = _load_star_and_slicers(spark, data_dir, "incident_id", "n_kills")
    selected_df = slicers.select(slicers.candidates(star.incidents))
    return selected_df.select("selection_id", "incident_id", "date", "n_kills")


def measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and deaths for each saved selection."""
    return _load_measures(spark, data_dir).totals()


def measure_kidnapping_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kidnapping rate for each saved selection."""
    return _load_measures(spark, data_dir).kidnapping_rate()


def measure_attack_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all attack types by deaths for each saved selection, ignoring its attack type filter."""
    return _load_measures(spark, data_dir).ranking(ATTACK_TYPES)


def measure_top_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deadliest attack type and its share of deaths for each saved selection."""
    return _load_measures(spark, data_dir).top_attack()


def measure_top_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target type with the most deaths and its share for each saved selection."""
    return _load_measures(spark, data_dir).top_target()


def measure_top_two_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two deadliest attack types and their combined share for each saved selection."""
    return _load_measures(spark, data_dir).top_two_attacks()


def measures_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all headline measures by country and year."""
    star = load_star(spark, data_dir, "country_id", *MEASURE_INPUT_COLUMNS)
    measures = Measures.per_group(star, ["country_id", "calendar_year"])
    return measures.headlines().withColumnRenamed("calendar_year", "year")


def measures_by_attack_and_target_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all headline measures by attack type and by target type for each saved selection."""
    measures = _load_measures(spark, data_dir)
    breakdown_df = union_all(
        measures.by_type(code_list)
        .withColumnsRenamed({code_list.id: "type_id", code_list.label: "label"})
        .withColumn("axis", lit(code_list.label))
        for code_list in (ATTACK_TYPES, TARGET_TYPES)
    )
    return breakdown_df.select(
        *dict.fromkeys(["selection_id", "axis", *breakdown_df.columns])
    )


def measure_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected country, group and year, and the titles, for each saved selection."""
    star = load_star(spark, data_dir, "group_name", *COUNTRIES.columns)
    return cards.titles(
        star, _slicers(star, data_dir, "countries", "group_names", "years")
    )


def measure_country_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country page's deadliest-incident card for each saved selection."""
    star = load_star(spark, data_dir, *COUNTRY_CARD_COLUMNS)
    return cards.country_cards(star, _slicers(star, data_dir, "countries"))


def measure_group_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the group page's deadliest-incident card for each saved selection."""
    return cards.group_cards(
        *_load_star_and_slicers(spark, data_dir, *GROUP_CARD_COLUMNS)
    )


def report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and deaths by year for each saved selection."""
    return reports.aggregate_selections_by_year(
        *_load_star_and_slicers(spark, data_dir, "n_kills")
    )


def report_attack_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each attack type across all slots for each saved selection."""
    return reports.compute_attack_mix(*_load_star_and_slicers(spark, data_dir))


def report_weapon_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weapon types and subtypes for each saved selection."""
    columns = ("city", *WEAPON_COLUMNS, *WEAPON_TYPES.columns, *ATTACK_TYPES.slot_ids)
    star = load_star(spark, data_dir, *columns)
    return reports.compute_weapon_mix(
        star, _slicers(star, data_dir, "cities", "weapon_types")
    )


def _load_star_and_slicers(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[StarSchema, Slicers]:
    star = load_star(spark, data_dir, *SLICER_INPUT_COLUMNS, *columns)
    return star, Slicers(star, read_selections(spark, data_dir))


def _slicers(star: StarSchema, data_dir: str, *slicer_names: str) -> Slicers:
    selections = read_selections(star.incidents.sparkSession, data_dir)
    return Slicers(star, selections.select("selection_id", *slicer_names))


def _load_measures(spark: SparkSession, data_dir: str) -> Measures:
    return Measures.per_selection(
        *_load_star_and_slicers(spark, data_dir, *MEASURE_INPUT_COLUMNS)
    )
