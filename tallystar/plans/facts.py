"""Star schema fact tables: the main fact, bridge tables and deadliest-incident tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, lit, year

from tallystar.operators.cleaning import mask_rows
from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import ordered_join, star_join
from tallystar.operators.positions import POSITION_COLUMN, join_derived_columns
from tallystar.operators.slots import nullify_duplicate_slots, unpivot_slots
from tallystar.plans.cleaning import INCIDENT_SORT_COLUMNS
from tallystar.schema import ATTACK_TYPES, COUNTRIES, WEAPON_SUBTYPES, WEAPON_TYPES
from tallystar.sources.sizes import fits_broadcast
from tallystar.wording import NO_SUMMARY, NOT_APPLICABLE

# The columns of the main fact table, in order.
FACT_COLUMNS = (
    "incident_id",
    "date",
    "country_id",
    "region_id",
    "state_id",
    "city_id",
    "latitude",
    "longitude",
    "location_description",
    "summary",
    "success",
    "suicide",
    "attack_type_id",
    "attack_type2_id",
    "attack_type3_id",
    "target_type_id",
    "target_subtype_id",
    "group_name",
    "motive",
    "guncertain",
    "individual",
    "n_perps",
    "n_perps_captured",
    "weap_type1_id",
    "weap_subtype1_id",
    "weap_type2_id",
    "weap_subtype2_id",
    "weap_detail",
    "n_kills",
    "n_wounded",
    "prop_dam",
    "prop_dam_extent_id",
    "prop_value",
    "prop_dam_desc",
    "hostkid_outcome_id",
)

# Working table columns needed for the weapon bridges and the group and country cards.
# Free text is excluded: summaries are joined later, only for the few top-ranked rows.
WEAPON_COLUMNS = (*WEAPON_TYPES.slot_ids, *WEAPON_SUBTYPES.slot_ids)
GROUP_CARD_COLUMNS = ("src_row_id", "date", "city", "group_name", "n_kills")
COUNTRY_CARD_COLUMNS = (
    *GROUP_CARD_COLUMNS,
    *COUNTRIES.columns,
    *ATTACK_TYPES.columns,
    "weap_type1_id",
)

_WEAPON_SLOTS = {
    code_list.id: code_list.slot_ids for code_list in (WEAPON_TYPES, WEAPON_SUBTYPES)
}


def build_main_fact(
    incidents: DataFrame, place_dims: dict[str, DataFrame]
) -> DataFrame:
    """Build the main fact, dropping labels and replacing place names with ``place_dims`` keys.

    If the input has only some working table columns, only the derivable fact columns are returned.
    """
    joined = star_join(incidents, place_dims).withColumnRenamed(
        "guncertain1", "guncertain"
    )
    available_columns = set(joined.columns)
    return joined.select(
        *(column for column in FACT_COLUMNS if column in available_columns)
    )


def build_main_fact_from_stored(
    incidents: DataFrame, place_dims: dict[str, DataFrame]
) -> DataFrame:
    """Build the main fact from stored incidents without shuffling the wide rows.

    If ``place_dims`` are too large to broadcast, only place names and row positions are shuffled.
    """
    if all(map(fits_broadcast, place_dims.values())):
        return build_main_fact(incidents, place_dims)

    def lookup_place_keys(df: DataFrame) -> DataFrame:
        return star_join(df.select(POSITION_COLUMN, *place_dims), place_dims).drop(
            *place_dims
        )

    required_columns = {*FACT_COLUMNS, *place_dims, "guncertain1"}
    projected = incidents.select(
        *(column for column in incidents.columns if column in required_columns)
    )
    return build_main_fact(join_derived_columns(projected, lookup_place_keys), {})


def build_sorted_main_fact(
    wide_df: DataFrame, keys_df: DataFrame, id_column: str
) -> DataFrame:
    """Build the main fact sorted by ``incident_id`` (and thus date), shuffling ``wide_df`` once.

    ``keys_df`` holds each incident's ``date``, its ``id_column`` and the ids ``wide_df`` lacks.
    """
    join_inputs = (
        df.withColumn("_year", year_partition_key()) for df in (wide_df, keys_df)
    )
    return build_main_fact(ordered_join(*join_inputs, ["_year", "date", id_column]), {})


def year_partition_key() -> Column:
    """Return the main fact's range partition key: the incident's year, or 0 if the date is null."""
    return coalesce(year("date"), lit(0))


def explode_attack_slots(df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Explode each row into one row per distinct attack type, keeping slot 1 even if null."""
    slots = ATTACK_TYPES.slot_ids
    return unpivot_slots(
        nullify_duplicate_slots(df, slots), carry, {ATTACK_TYPES.id: slots}, slots
    )


def build_attack_bridge(fact: DataFrame) -> DataFrame:
    """Build the attack bridge table, with one row per incident and attack type."""
    return explode_attack_slots(fact, ["country_id", "city_id", "incident_id"]).drop(
        "slot"
    )


def build_weapon_bridge(
    df: DataFrame,
    place_column: str = "city_id",
    details: Sequence[str] = ("weap_detail",),
) -> DataFrame:
    """Build the weapon bridge table used for dashboard counts, which has no incident key.

    The second weapon slot is included if and only if the incident has a second *attack type*. This
    drops some weapons and adds empty ones, but published figures depend on it. See
    ``build_incident_weapon_bridge`` for the corrected version.
    """
    guard_columns = ATTACK_TYPES.slot_ids[:2]
    deduplicated = nullify_duplicate_slots(df, guard_columns)
    unpivoted = unpivot_slots(
        deduplicated, [place_column, *details], _WEAPON_SLOTS, guard_columns
    )
    return unpivoted.select(place_column, *_WEAPON_SLOTS, *details)


def build_incident_weapon_bridge(fact: DataFrame) -> DataFrame:
    """Return one row per incident and weapon slot, omitting slot 2 if its weapon type is null."""
    carry = ["incident_id", "country_id", "weap_detail"]
    unpivoted = unpivot_slots(fact, carry, _WEAPON_SLOTS, WEAPON_TYPES.slot_ids)
    return unpivoted.select(
        "incident_id", "slot", "country_id", *_WEAPON_SLOTS, "weap_detail"
    )


def deadliest_sort_order(columns: Sequence[str]) -> list[str | Column]:
    """Return the sort order: deaths descending, nulls last, ties broken by lowest ``incident_id``.

    If ``incident_id`` is not assigned yet, ties are broken by the columns used to assign it.
    """
    tiebreakers = ["incident_id"] if "incident_id" in columns else INCIDENT_SORT_COLUMNS
    return [desc_nulls_last("n_kills"), *tiebreakers]


def get_deadliest_per_key(incidents: DataFrame, *keys: str) -> DataFrame:
    """Return the deadliest incident for each combination of ``keys``, without its summary."""
    return top_n_per_group(
        incidents.drop("summary"), keys, deadliest_sort_order(incidents.columns)
    )


def get_country_card_candidates(incidents: DataFrame) -> DataFrame:
    """Return the deadliest incident per country id that has a city, attack type and weapon type."""
    output_columns = {"incident_id", "country_id", ATTACK_TYPES.id, *GROUP_CARD_COLUMNS}
    candidates = get_deadliest_per_key(
        incidents.filter(_has_required_card_fields()), "country_id"
    )
    return candidates.select(
        *(column for column in candidates.columns if column in output_columns)
    )


def get_deadliest_by_country(
    candidates: DataFrame, countries: DataFrame, attack_labels: DataFrame
) -> DataFrame:
    """Return the deadliest candidate per country label, with its summary if present.

    ``candidates`` comes from ``get_country_card_candidates``. Details are masked for incidents
    with zero deaths. A null death count is filled with 0 and its details are not masked.
    """
    country_labels = countries.select("country_id", "country")
    lookups = {"country_id": country_labels, ATTACK_TYPES.id: attack_labels}
    labelled = star_join(candidates, lookups)
    deadliest = top_n_per_group(
        labelled, ["country"], deadliest_sort_order(candidates.columns)
    )
    details = [
        c
        for c in ("city", "summary", "attack_type", "group_name")
        if c in deadliest.columns
    ]
    projected = deadliest.select("country_id", "country", "date", *details, "n_kills")
    mask_values = {"date": None, **dict.fromkeys(details, NOT_APPLICABLE)}
    masked = mask_rows(projected, col("n_kills") == 0, mask_values).fillna(
        {"n_kills": 0}
    )
    return masked.fillna({"summary": NO_SUMMARY}) if "summary" in details else masked


def get_deadliest_by_country_complete(incidents: DataFrame) -> DataFrame:
    """Return the deadliest incident per country id, flagging those the country card excludes."""
    flagged = incidents.withColumn("passed_over", ~_has_required_card_fields())
    candidates = get_deadliest_per_key(flagged, "country_id", "passed_over")
    card_kills = expr(
        "max(if(passed_over, NULL, n_kills)) OVER (PARTITION BY country_id)"
    )
    return get_deadliest_per_key(
        candidates.withColumn("n_kills_shown", card_kills), "country_id"
    ).select(
        "country_id",
        "incident_id",
        "date",
        "city",
        "group_name",
        "n_kills",
        "passed_over",
        "n_kills_shown",
    )


def get_group_card_candidates(incidents: DataFrame) -> DataFrame:
    """Return the deadliest incident per group name. The input must have ``incident_id``."""
    deadliest = get_deadliest_per_key(incidents, "group_name")
    return deadliest.select("incident_id", "country_id", *GROUP_CARD_COLUMNS)


def deadliest_by_group(
    candidates: DataFrame, groups: DataFrame, cities: DataFrame
) -> DataFrame:
    """Join group and city keys onto the candidates. A null group name yields a null id.

    ``candidates`` is the output of ``get_group_card_candidates`` with summaries added.
    """
    lookups = {
        "group_name": groups.select("group_name", "group_name_id"),
        "city": cities,
    }
    return star_join(candidates, lookups).select(
        "group_name_id",
        "incident_id",
        "country_id",
        "date",
        "city_id",
        "n_kills",
        "summary",
    )


def _has_required_card_fields() -> Column:
    return expr(
        "city IS NOT NULL AND attack_type_id IS NOT NULL AND weap_type1_id IS NOT NULL"
    )
