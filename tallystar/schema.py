"""Schemas, code lists and sentinel values for the incident data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Raw report columns, in the order they appear in CSV deliveries.
REPORT_SCHEMA = {
    "src_row_id": "bigint",
    "year": "int",
    "month": "int",
    "day": "int",
    "country_id": "int",
    "country": "string",
    "region_id": "int",
    "region": "string",
    "state": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "location_description": "string",
    "summary": "string",
    "success": "int",
    "suicide": "int",
    "attack_type_id": "int",
    "attack_type": "string",
    "attack_type2_id": "int",
    "attack_type2": "string",
    "attack_type3_id": "int",
    "attack_type3": "string",
    "target_type_id": "int",
    "target_type": "string",
    "target_subtype_id": "int",
    "target_subtype": "string",
    "group_name": "string",
    "motive": "string",
    "guncertain1": "int",
    "individual": "int",
    "n_perps": "int",
    "n_perps_captured": "int",
    "weap_type1_id": "int",
    "weap_type1": "string",
    "weap_subtype1_id": "int",
    "weap_subtype1": "string",
    "weap_type2_id": "int",
    "weap_type2": "string",
    "weap_subtype2_id": "int",
    "weap_subtype2": "string",
    "weap_detail": "string",
    "n_kills": "int",
    "n_wounded": "int",
    "prop_dam": "int",
    "prop_dam_extent_id": "int",
    "prop_dam_extent": "string",
    "prop_value": "decimal(18,2)",
    "prop_dam_desc": "string",
    "hostkid_outcome_id": "int",
    "hostkid_outcome": "string",
    "country2_id": "int",
    "country2": "string",
    "hostkid": "int",
    "alternative_id": "int",
    "alternative": "string",
}

# Each change record contains the full after-image of the affected report.
CHANGE_SCHEMA = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp",
    "received_at": "timestamp",
    **REPORT_SCHEMA,
}

DELIVERY_SCHEMA = {"file_id": "bigint", "file_name": "string", "content": "binary"}

SELECTION_SCHEMA = {
    "selection_id": "bigint",
    "years": "array<int>",
    "regions": "array<string>",
    "countries": "array<string>",
    "states": "array<string>",
    "cities": "array<string>",
    "attack_types": "array<string>",
    "target_types": "array<string>",
    "weapon_types": "array<string>",
    "group_names": "array<string>",
}

# Deduplication key: reports that match on these columns describe the same incident.
DUPLICATE_KEY = (
    "date",
    "country_id",
    "region_id",
    "state",
    "city",
    "latitude",
    "longitude",
    "summary",
    "attack_type_id",
    "attack_type2_id",
    "attack_type3_id",
    "target_type_id",
    "target_subtype_id",
    "group_name",
    "weap_type1_id",
    "weap_subtype1_id",
    "weap_type2_id",
    "weap_subtype2_id",
    "weap_detail",
    "n_kills",
    "n_wounded",
    "prop_dam_extent_id",
    "prop_value",
    "hostkid_outcome_id",
)

# Columns dropped during cleaning because they are too ambiguous to analyse.
RAW_ONLY_COLUMNS = (
    "country2_id",
    "country2",
    "hostkid",
    "alternative_id",
    "alternative",
)

INCIDENT_COLUMNS = (
    "incident_id",
    "date",
    *(c for c in REPORT_SCHEMA if c not in RAW_ONLY_COLUMNS),
)

# Sentinel values that the source data uses for unknown names and numbers.
UNKNOWN = "Unknown"
UNKNOWN_SENTINELS = (-9, -99)

# Correct ids for damage extents whose label takes precedence over their often miscoded id.
EXTENT_CODES = {"Minor (likely < $1 million)": 3}


@dataclass(frozen=True)
class CodeList:
    """A small lookup of (id, label) pairs that reports reference in one or more numbered slots.

    Each slot is a label column with a matching ``<slot>_id`` column.
    """

    label: str
    table: str
    slots: tuple[str, ...]
    keeps_null_id: bool = False

    @property
    def id(self) -> str:
        """The id column of the code list's dimension table."""
        return f"{self.label}_id"

    @property
    def slot_ids(self) -> tuple[str, ...]:
        """The report's id columns, in slot order."""
        return tuple(f"{slot}_id" for slot in self.slots)

    @property
    def columns(self) -> tuple[str, ...]:
        """All of the report's id and label columns for this code list."""
        return (*self.slot_ids, *self.slots)


COUNTRIES = CodeList("country", "dim_countries", ("country",))
REGIONS = CodeList("region", "dim_regions", ("region",))
ATTACK_TYPES = CodeList(
    "attack_type", "dim_attack_types", ("attack_type", "attack_type2", "attack_type3")
)
TARGET_TYPES = CodeList(
    "target_type", "dim_target_types", ("target_type",), keeps_null_id=True
)
TARGET_SUBTYPES = CodeList("target_subtype", "dim_target_subtypes", ("target_subtype",))
WEAPON_TYPES = CodeList("weap_type", "dim_weapon_types", ("weap_type1", "weap_type2"))
WEAPON_SUBTYPES = CodeList(
    "weap_subtype", "dim_weapon_subtypes", ("weap_subtype1", "weap_subtype2")
)
DAMAGE_EXTENTS = CodeList("prop_dam_extent", "dim_damage_extents", ("prop_dam_extent",))
HOSTAGE_OUTCOMES = CodeList(
    "hostkid_outcome", "dim_hostage_outcomes", ("hostkid_outcome",)
)

CODE_LISTS = (
    COUNTRIES,
    REGIONS,
    ATTACK_TYPES,
    TARGET_TYPES,
    TARGET_SUBTYPES,
    WEAPON_TYPES,
    WEAPON_SUBTYPES,
    DAMAGE_EXTENTS,
    HOSTAGE_OUTCOMES,
)
CODE_COLUMNS = tuple(column for code_list in CODE_LISTS for column in code_list.columns)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
