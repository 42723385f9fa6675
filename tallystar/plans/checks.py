"""Data quality checks for the star schema and its source data. Each returns a DataFrame of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, desc, expr, row_number, when

from tallystar.functions.fingerprints import row_fingerprint
from tallystar.functions.geo import distance_km, has_valid_coordinates
from tallystar.functions.incidents import totals
from tallystar.operators import quality
from tallystar.operators.groups import top_n_per_group, mark_duplicates
from tallystar.operators.joins import lookup
from tallystar.operators.slots import nullify_duplicate_slots
from tallystar.plans.dimensions import code_uses
from tallystar.plans.reports import compare_totals, country_year_totals
from tallystar.plans.star import DIMENSION_KEYS, MAIN_FACT, WORKING_TABLE, StarSchema
from tallystar.schema import (
    ATTACK_TYPES,
    CODE_LISTS,
    DUPLICATE_KEY,
    UNKNOWN,
    UNKNOWN_SENTINELS,
)
from tallystar.sources.scratch import materialize

# Maps each foreign key of the main fact table to the (dimension table, column) it references.
RELATIONSHIPS = {
    "date": ("dim_dates", "date"),
    "state_id": ("dim_states", "state_id"),
    "city_id": ("dim_cities", "city_id"),
    "group_name": ("dim_groups", "group_name"),
    **{
        code_list.slot_ids[0]: (code_list.table, code_list.id)
        for code_list in CODE_LISTS
    },
}


def primary_keys(star: StarSchema, incident_table: str = WORKING_TABLE) -> DataFrame:
    """Check that the primary keys of the dimensions and ``incident_table`` are non-null and unique."""
    keys = {incident_table: "incident_id", **DIMENSION_KEYS}
    tables = star.tables(keys)
    return quality.check_primary_keys(
        {name: (tables[name], key) for name, key in keys.items()}
    )


def foreign_keys(star: StarSchema) -> DataFrame:
    """Count the fact rows that match zero, one or multiple dimension rows for each foreign key."""
    tables = star.tables([table for table, _ in RELATIONSHIPS.values()])
    references = {
        column: (tables[table], key) for column, (table, key) in RELATIONSHIPS.items()
    }
    return quality.check_foreign_keys(star[MAIN_FACT], references)


def group_mapping(star: StarSchema) -> DataFrame:
    """Map each group name in the working table to its id in the group dimension."""
    names_df = star.incidents.select("group_name").distinct()
    return (
        star["dim_groups"]
        .join(names_df, "group_name")
        .select("group_name_id", "group_name")
    )


def group_totals(star: StarSchema) -> DataFrame:
    """Recompute each group's totals and reconcile them with the group dimension.

    Incidents with a null group name have no join key, so their row never matches.
    """
    stored_df = star["dim_groups"].select(
        "group_name",
        "group_name_id",
        "n_terror_attacks",
        col("n_deaths").alias("stored_deaths"),
    )
    totals_match = expr(
        "n_incidents <=> n_terror_attacks AND n_deaths <=> stored_deaths"
    )
    recomputed_df = star.incidents.groupBy("group_name").agg(*totals())
    return recomputed_df.join(stored_df, "group_name", "left").select(
        "group_name_id",
        "group_name",
        "n_incidents",
        "n_deaths",
        totals_match.alias("matches"),
    )


def bridge_count(incidents_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Compare the count of non-null, deduplicated attack slots with the bridge table's row count.

    The bridge table also has rows for null first slots, which the slot count excludes.
    """
    slot_by_alias = {
        f"n_slot{number}": slot
        for number, slot in enumerate(ATTACK_TYPES.slot_ids, start=1)
    }
    slot_counts_df = nullify_duplicate_slots(incidents_df, ATTACK_TYPES.slot_ids).agg(
        *(count(slot).alias(name) for name, slot in slot_by_alias.items())
    )
    total_exprs = {
        "n_slots": sum(map(col, slot_by_alias)),
        "n_bridge_rows": bridge_df.agg(count("*")).scalar(),
    }
    return slot_counts_df.withColumns(total_exprs).withColumn(
        "matches", expr("n_slots = n_bridge_rows")
    )


def check_dashboard_totals(star: StarSchema) -> DataFrame:
    """Reconcile yearly country totals from the date dimension with those by reported year."""
    totals_by_side = {
        "dashboard": country_year_totals(star),
        "source": star.incidents.groupBy("country_id", "year").agg(*totals()),
    }
    return compare_totals(totals_by_side, ["country_id", "year"], "{side}_{measure}")


def find_label_conflicts(reports_df: DataFrame) -> DataFrame:
    """Return the (id, label) pairs whose id has multiple labels or whose label has multiple ids."""
    n_labels = count("*").over(Window.partitionBy("code_list", "id"))
    n_ids = count("*").over(Window.partitionBy("code_list", "label"))
    return (
        code_uses(reports_df, CODE_LISTS)
        .filter(col("id").isNotNull())
        .withColumns(
            {"n_labels": n_labels, "n_ids": when(col("label").isNotNull(), n_ids)}
        )
        .filter("n_labels > 1 OR n_ids > 1")
    )


def find_residual_duplicates(incidents_df: DataFrame) -> DataFrame:
    """Return incidents that became duplicates of an earlier one after value normalization."""
    display_cols = ["date", "country_id", "n_kills"]
    cleaned_key = row_fingerprint(incidents_df, DUPLICATE_KEY).alias("cleaned_key")
    keyed_df = materialize(
        incidents_df.select("src_row_id", cleaned_key, *display_cols), "incidents"
    )
    return (
        mark_duplicates(keyed_df, "cleaned_key", "src_row_id")
        .filter("src_row_id > first_id")
        .select("src_row_id", col("first_id").alias("same_as"), *display_cols)
    )


def find_ambiguous_place_names(incidents_df: DataFrame) -> DataFrame:
    """Return state and city names that occur in multiple countries and so share one dimension id."""
    name_window = Window.partitionBy("level", "name")
    rank_window = name_window.orderBy(desc("n_incidents"), "country_id")
    return (
        incidents_df.unpivot("country_id", ["state", "city"], "level", "name")
        .filter(col("name").isNotNull())
        .groupBy("level", "name", "country_id")
        .agg(count("*").alias("n_incidents"))
        .withColumn("n_countries", count("*").over(name_window))
        .withColumn("is_main", row_number().over(rank_window) == 1)
        .filter("n_countries > 1")
    )


def find_suspect_coordinates(
    incidents_df: DataFrame, max_km: float = 100.0
) -> DataFrame:
    """Return incidents with missing, invalid or outlying coordinates, with a suggested correction.

    A town is identified by country, state and city. The correction is the town's most frequent
    valid position. ``problem`` is ``missing``, ``out_of_range``, ``zero`` or ``far_from_town``.
    """
    town_keys = ["country_id", "state", "city"]
    coord_cols = ["latitude", "longitude"]
    invalid_reason = (
        when(expr("latitude IS NULL OR longitude IS NULL"), "missing")
        .when(~has_valid_coordinates(), "out_of_range")
        .when(expr("latitude = 0 AND longitude = 0"), "zero")
    )
    valid_df = incidents_df.dropna(subset=town_keys).filter(invalid_reason.isNull())
    coord_counts_df = valid_df.groupBy(*town_keys, *coord_cols).count()
    town_coords_df = top_n_per_group(
        coord_counts_df, town_keys, [desc("count"), *coord_cols]
    ).selectExpr(*town_keys, "latitude AS town_latitude", "longitude AS town_longitude")
    is_far = distance_km(*coord_cols, "town_latitude", "town_longitude") > max_km
    problem = coalesce(invalid_reason, when(is_far, "far_from_town")).alias("problem")
    return (
        lookup(incidents_df, town_coords_df, town_keys)
        .select("src_row_id", problem, *coord_cols, "town_latitude", "town_longitude")
        .filter(col("problem").isNotNull())
    )


def profile_reports(reports_df: DataFrame) -> DataFrame:
    """Profile each raw column for missing values, cardinality and "unknown" placeholders."""
    placeholders = {
        name: (UNKNOWN,) if dtype == "string" else UNKNOWN_SENTINELS
        for name, dtype in reports_df.dtypes
    }
    return quality.profile_columns(
        reports_df, {**placeholders, "month": (0,), "day": (0,)}
    )
