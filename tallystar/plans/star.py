"""The star schema as a collection of named tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from tallystar.concurrency import map_concurrently
from tallystar.functions.text import MatchNormalizer, exact
from tallystar.operators.joins import no_hot_keys, sparse_lookup, star_join
from tallystar.plans import cleaning, dimensions, facts
from tallystar.schema import ATTACK_TYPES, CODE_LISTS, COUNTRIES, CodeList
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse

WORKING_TABLE = "clean_incidents"
MAIN_FACT = "fact_incidents"

# Snapshot of the working table taken when the star schema was built. Excludes later appends.
STAR_INCIDENTS = "star_incidents"

PLACE_DIMENSIONS = {"state": "dim_states", "city": "dim_cities"}

DIMENSION_KEYS = {
    "dim_groups": "group_name_id",
    **{table: f"{place}_id" for place, table in PLACE_DIMENSIONS.items()},
    **{code_list.table: code_list.id for code_list in CODE_LISTS},
}
DIMENSIONS = (*DIMENSION_KEYS, "dim_dates")

DERIVED_FACTS = (
    "bridge_attack_types",
    "bridge_weapon_types",
    "fact_deadliest_by_country",
    "fact_deadliest_by_group",
)
STAR_TABLES = (*DIMENSIONS, MAIN_FACT, *DERIVED_FACTS)


class StarSchema:
    """The working table and the 18 tables derived from it, accessible as ``star[name]``.

    Persisted tables are read from storage. The rest are built lazily on first access, so an ad hoc
    query only computes the tables it uses. If the working table has no summaries, they are read
    from ``reports``. ``matching`` controls how derived tables compare and sort text.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        reports: DataFrame | None = None,
        matching: MatchNormalizer = exact,
    ):
        self.incidents = tables[WORKING_TABLE]
        self.matching = matching
        self._reports = reports
        self._tables = dict(tables)
        self._code_uses: DataFrame | None = None
        self._code_uses_lock = threading.Lock()

    @classmethod
    def load(cls, warehouse: Warehouse) -> StarSchema:
        """Load the most recently published star schema from a warehouse."""
        snapshot = warehouse.snapshot()
        tables = {name: snapshot.read(name) for name in STAR_TABLES}
        return cls({WORKING_TABLE: snapshot.read(STAR_INCIDENTS), **tables})

    @classmethod
    def from_reports(cls, reports: DataFrame, columns: Sequence[str]) -> StarSchema:
        """Build a temporary star schema over the given ``columns`` of the working table.

        ``reports`` must have unique ids. They are cleaned once, and incident ids are assigned only
        if ``columns`` includes ``incident_id``.
        """
        incidents = cleaning.clean_reports(reports)
        data_columns = [
            column for column in dict.fromkeys(columns) if column != "incident_id"
        ]
        if "incident_id" in columns:
            return cls(
                {WORKING_TABLE: cleaning.assign_incident_ids(incidents, data_columns)},
                reports,
            )
        return cls(
            {WORKING_TABLE: materialize(incidents.select(*data_columns), "incidents")},
            reports,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = _TABLE_BUILDERS[name](self)
        return self._tables[name]

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return the requested tables by name, building any missing ones concurrently."""
        dfs = map_concurrently(self.incidents.sparkSession, self.__getitem__, names)
        return dict(zip(names, dfs, strict=True))

    def code_uses(self) -> DataFrame:
        """Return usage counts for all code lists, computed once and shared by their dimensions."""
        with self._code_uses_lock:
            if self._code_uses is None:
                columns = set(self.incidents.columns)
                available_lists = [
                    code_list
                    for code_list in CODE_LISTS
                    if columns.issuperset(code_list.columns)
                ]
                usage_df = dimensions.code_uses(
                    self.incidents, available_lists, self.matching
                )
                self._code_uses = materialize(usage_df, "code-uses")
            return self._code_uses

    def pairs(self, code_list: CodeList) -> DataFrame:
        """Return the (id, label) pairs of a code list, without other dimension columns."""
        if code_list.table in self._tables:
            return self._tables[code_list.table].select(code_list.id, code_list.label)
        return dimensions.build_code_dimension(self.code_uses(), code_list)

    def group_names(self) -> DataFrame:
        """Return the distinct group names without triggering surrogate key generation."""
        if "dim_groups" in self._tables:
            return self["dim_groups"].select("group_name")
        return self.incidents.select("group_name").distinct()

    def with_summaries(self, top_incidents: DataFrame) -> DataFrame:
        """Join ``summary`` onto a small set of incidents.

        The summaries of all other incidents are neither shuffled nor materialized.
        """
        has_summaries = self._reports is None
        join_key, source_df = (
            ("incident_id", self.incidents)
            if has_summaries
            else ("src_row_id", self._reports)
        )
        summaries = source_df.select(join_key, "summary")
        return sparse_lookup(
            summaries, top_incidents, [join_key], "inner", hot=no_hot_keys
        )

    def country_leaders(self, summaries: bool = False) -> DataFrame:
        """Return the rows of ``fact_deadliest_by_country``.

        The summary column is only guaranteed to be present if ``summaries`` is true.
        """
        if "fact_deadliest_by_country" in self._tables:
            return self["fact_deadliest_by_country"]
        candidates = facts.get_country_card_candidates(self.incidents)
        candidates = self.with_summaries(candidates) if summaries else candidates
        attack_labels = dimensions.get_display_labels(
            self.pairs(ATTACK_TYPES), ATTACK_TYPES, self.matching
        )
        return facts.get_deadliest_by_country(
            candidates, self.pairs(COUNTRIES), attack_labels
        )

    def group_leaders(self, *extra_columns: str, summaries: bool = True) -> DataFrame:
        """Return each group's deadliest incident with names instead of ids, plus ``extra_columns``.

        If the fact table is available, names are joined from the dimensions. Otherwise the
        incidents are selected directly from the working table, which requires no surrogate keys.
        """
        base_columns = [
            "group_name",
            "city",
            "date",
            "n_kills",
            *(["summary"] if summaries else []),
        ]
        extra_columns = [
            column
            for column in dict.fromkeys(extra_columns)
            if column not in base_columns
        ]
        if "fact_deadliest_by_group" not in self._tables:
            top_incidents = facts.get_deadliest_per_key(self.incidents, "group_name")
            required_columns = {
                "incident_id",
                "src_row_id",
                *base_columns,
                *extra_columns,
            }
            top_incidents = top_incidents.select(
                *(
                    column
                    for column in top_incidents.columns
                    if column in required_columns
                )
            )
            return (
                self.with_summaries(top_incidents) if summaries else top_incidents
            ).select(*base_columns, *extra_columns)
        dims_by_key = {
            "group_name_id": self["dim_groups"],
            "city_id": self["dim_cities"],
        }
        joined_df = star_join(self["fact_deadliest_by_group"], dims_by_key).select(
            "incident_id", *base_columns
        )
        if extra_columns:
            joined_df = joined_df.join(
                self.incidents.select("incident_id", *extra_columns), "incident_id"
            )
        return joined_df.drop("incident_id")

    def places(self) -> dict[str, DataFrame]:
        """Return the dimension table for each place column in the working table."""
        table_names = {
            p: table
            for p, table in PLACE_DIMENSIONS.items()
            if p in self.incidents.columns
        }
        tables = self.tables(table_names.values())
        return {place: tables[table] for place, table in table_names.items()}


_TABLE_BUILDERS: dict[str, Callable[[StarSchema], DataFrame]] = {
    **{
        code_list.table: lambda star, code_list=code_list: star.pairs(code_list)
        for code_list in CODE_LISTS
        if code_list != COUNTRIES
    },
    "dim_dates": lambda star: dimensions.build_date_dimension(
        star.incidents.sparkSession
    ),
    "dim_countries": lambda star: dimensions.build_country_dimension(star.code_uses()),
    "dim_states": lambda star: dimensions.build_place_dimension(
        star.incidents, "state", star.matching
    ),
    "dim_cities": lambda star: dimensions.build_place_dimension(
        star.incidents, "city", star.matching
    ),
    "dim_groups": lambda star: dimensions.build_group_dimension(
        star.incidents, star.pairs(COUNTRIES), star.matching
    ),
    MAIN_FACT: lambda star: facts.build_main_fact(star.incidents, star.places()),
    "bridge_attack_types": lambda star: facts.build_attack_bridge(star[MAIN_FACT]),
    "bridge_weapon_types": lambda star: facts.build_weapon_bridge(star[MAIN_FACT]),
    "fact_deadliest_by_country": lambda star: star.country_leaders(summaries=True),
    "fact_deadliest_by_group": lambda star: facts.deadliest_by_group(
        star.with_summaries(facts.get_group_card_candidates(star.incidents)),
        star["dim_groups"],
        star["dim_cities"],
    ),
}
