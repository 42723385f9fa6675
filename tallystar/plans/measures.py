"""The dashboard's headline measures, computed for many filter contexts in one job.

A filter context is the set of filters applied to one dashboard cell: a selection, a group such as
(country, year), or both. Incidents are scanned once and pre-aggregated by context, attack type and
target type. Every measure is then a small query over those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, lit, struct, when

from tallystar import wording
from tallystar.functions.text import format_caption, rounded_percent
from tallystar.operators.joins import join_null_safe, lookup
from tallystar.operators.slots import nullify_duplicate_slots, count_used_slots
from tallystar.plans.dimensions import get_display_labels
from tallystar.plans.slicers import Slicers, add_calendar_year
from tallystar.plans.star import StarSchema
from tallystar.schema import ATTACK_TYPES, TARGET_TYPES, CodeList
from tallystar.sources.scratch import materialize

# Working table columns that the measures read, in addition to those that define the contexts.
MEASURE_INPUT_COLUMNS = (
    "date",
    "n_kills",
    "hostkid_outcome_id",
    *ATTACK_TYPES.columns,
    *TARGET_TYPES.columns,
)

# Code lists ranked by deaths, mapped to their slicers. Each ranking ignores its own slicer.
_RANKED_CODE_LISTS = {ATTACK_TYPES: "attack_types", TARGET_TYPES: "target_types"}

# A single-type context stores its type id under an alias to avoid colliding with the ranked ids.
_OUTPUT_COLUMN_ALIASES = {
    f"own_{code_list.id}": code_list.id for code_list in _RANKED_CODE_LISTS
}

_ADDITIVE_MEASURES = ("n_incidents", "n_deaths", "n_with_outcome", "n_bridge_rows")


@dataclass(frozen=True)
class Measures:
    """Measures over a star schema. Each method returns one row per context unless noted otherwise.

    As on a dashboard, a count over no rows is null, and a caption shows only its static text when
    its value is null. A context may be a single attack or target type. This filters it just as the
    type's slicer would, so rankings and denominators that ignore the slicer also ignore this filter.
    """

    star: StarSchema
    keys: list[str]
    contexts: DataFrame
    cells: DataFrame
    slicers: Slicers | None

    @classmethod
    def per_selection(
        cls, star: StarSchema, slicers: Slicers, by: Sequence[str] = ()
    ) -> Measures:
        """Create one context per selection or, with ``by``, per group within each selection."""
        grain = list(dict.fromkeys([*by, ATTACK_TYPES.id, TARGET_TYPES.id]))
        aggregations = dict.fromkeys(_ADDITIVE_MEASURES, F.sum)
        slicer_flags = list(_RANKED_CODE_LISTS.values())
        incidents = _compute_additive_measures(slicers.candidates(star.incidents))
        cells = slicers.aggregate(incidents, grain, aggregations, lifted=slicer_flags)
        cells = materialize(cells, "measure-cells")
        selection_measures = cls(star, ["selection_id"], slicers.ids, cells, slicers)
        if not by:
            return selection_measures
        selected = cells.filter(" AND ".join(slicer_flags))
        return selection_measures._within(
            selected.select("selection_id", *by).distinct()
        )

    @classmethod
    def per_group(cls, star: StarSchema, by: Sequence[str]) -> Measures:
        """Create one context per group over all incidents. ``by`` may include ``calendar_year``."""
        if not by:
            raise ValueError(
                "For figures over all incidents, use a selection without any list."
            )
        cells = (
            _compute_additive_measures(add_calendar_year(star.incidents))
            .groupBy(*dict.fromkeys([*by, ATTACK_TYPES.id, TARGET_TYPES.id]))
            .agg(*(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES))
        )
        slicer_flags = dict.fromkeys(_RANKED_CODE_LISTS.values(), lit(True))
        cells = materialize(cells, "measure-cells").withColumns(slicer_flags)
        contexts = cells.select(*by).distinct()
        return cls(star, list(by), contexts, cells, None)._within(contexts)

    def by_type(self, code_list: CodeList) -> DataFrame:
        """Return the rank and ``headlines`` of each visible attack or target type per context."""
        ranked = materialize(
            self.ranking(code_list).filter("visible").drop("visible"), "ranked-types"
        )
        keys = [*self._shown_keys(), code_list.id]
        headlines = self._within(ranked.select(keys)).headlines()
        return join_null_safe(ranked.drop("n_deaths"), headlines, keys, "inner")

    def totals(self) -> DataFrame:
        """Return the incident and death counts."""
        return self._per_context([self._sums()], "n_incidents", "n_deaths")

    def kidnapping_rate(self) -> DataFrame:
        """Return the number of incidents with a hostage outcome per 100 attack bridge rows.

        An incident with several attack types has several bridge rows, which lowers the rate.
        """
        count_columns = ("n_with_outcome", "n_bridge_rows")
        return self._per_context([self._sums()], *count_columns, _kidnapping_pct())

    def ranking(self, code_list: CodeList) -> DataFrame:
        """Return one row per context and attack or target type, ranked by deaths.

        All types are ranked, including those without incidents and those excluded by the context's
        slicer on this code list; ``visible`` is false for the latter. Ties share a rank and leave
        gaps. A context restricted to one of the types returns only that type's row.
        """
        ranked = self._ranking(code_list)
        if _own(code_list) in self.keys:
            ranked = ranked.filter(col(code_list.id) == col(_own(code_list))).drop(
                _own(code_list)
            )
        return ranked.withColumnsRenamed(_OUTPUT_COLUMN_ALIASES)

    def top_attack(self) -> DataFrame:
        """Return the deadliest attack type, if visible, and the largest share among visible types."""
        return self._per_context(
            [self._podium(ATTACK_TYPES, "attack")], *_top_ranked_columns("attack")
        )

    def top_target(self) -> DataFrame:
        """Return the same measures as ``top_attack``, for target types."""
        return self._per_context(
            [self._podium(TARGET_TYPES, "target")], *_top_ranked_columns("target")
        )

    def top_two_attacks(self) -> DataFrame:
        """Return the attack types ranked 1 and 2, and their share of deaths across all targets."""
        return self._per_context(
            [self._sums(), self._podium(ATTACK_TYPES, "attack")], *_top_two_columns()
        )

    def headlines(self) -> DataFrame:
        """Return all measures in a single DataFrame."""
        aggregates = [
            self._sums(),
            self._podium(ATTACK_TYPES, "attack"),
            self._podium(TARGET_TYPES, "target"),
        ]
        columns = [
            _kidnapping_pct(),
            *_top_ranked_columns("attack"),
            *_top_ranked_columns("target"),
            *_top_two_columns(),
        ]
        return self._per_context(aggregates, "n_incidents", "n_deaths", *columns)

    def _within(self, contexts: DataFrame) -> Measures:
        """Return measures for narrower contexts. A single-type context gets all types' cells."""
        fixed_code_lists = [
            code_list
            for code_list in _RANKED_CODE_LISTS
            if code_list.id in contexts.columns
        ]
        contexts = contexts.withColumnsRenamed(
            {code_list.id: _own(code_list) for code_list in fixed_code_lists}
        )
        cells = self.cells
        if new_keys := [key for key in contexts.columns if key not in cells.columns]:
            join_keys = [key for key in contexts.columns if key not in new_keys]
            types = contexts.groupBy(*join_keys).agg(
                collect_list(struct(*new_keys)).alias("types")
            )
            if join_keys:
                cells = join_null_safe(cells, types, join_keys, "inner")
            else:
                cells = cells.withColumn("types", types.scalar())
            cells = cells.select(*self.cells.columns, inline("types"))
        slicer_flags = {
            _RANKED_CODE_LISTS[c]: col(c.id).eqNullSafe(col(_own(c)))
            for c in fixed_code_lists
        }
        cells = cells.withColumns(slicer_flags)
        return replace(self, keys=contexts.columns, contexts=contexts, cells=cells)

    def _shown_keys(self) -> list[str]:
        return [_OUTPUT_COLUMN_ALIASES.get(key, key) for key in self.keys]

    def _ranking(self, code_list: CodeList) -> DataFrame:
        other_slicers = " AND ".join(
            name for other, name in _RANKED_CODE_LISTS.items() if other != code_list
        )
        deaths = (
            self.cells.filter(other_slicers)
            .groupBy(*self.keys, code_list.id)
            .agg(F.sum("n_deaths").alias("n_deaths"))
        )
        rank_window = Window.partitionBy(*self.keys).orderBy(
            coalesce("n_deaths", lit(0)).desc()
        )
        members = join_null_safe(
            self._members(code_list), deaths, [*self.keys, code_list.id], "left"
        )
        if _own(code_list) in self.keys:
            members = members.withColumn(
                "visible", col(code_list.id).eqNullSafe(col(_own(code_list)))
            )
        rank = F.rank().over(rank_window).alias("death_rank")
        return members.select(
            *self.keys, code_list.id, code_list.label, "n_deaths", rank, "visible"
        )

    def _per_context(
        self, aggregates: Sequence[DataFrame], *columns: str | Column
    ) -> DataFrame:
        joined = self.contexts
        for aggregate in aggregates:
            joined = join_null_safe(joined, aggregate, self.keys, "left")
        return joined.select(*self.keys, *columns).withColumnsRenamed(
            _OUTPUT_COLUMN_ALIASES
        )

    def _sums(self) -> DataFrame:
        filtered_sums = (
            F.sum(when(col("target_types"), col(n))).alias(n)
            for n in _ADDITIVE_MEASURES
        )
        deaths_any_target = F.sum("n_deaths").alias("n_deaths_any_target")
        return (
            self.cells.filter("attack_types")
            .groupBy(*self.keys)
            .agg(*filtered_sums, deaths_any_target)
        )

    def _members(self, code_list: CodeList) -> DataFrame:
        """Return one row per context and type in the code list, with a ``visible`` flag."""
        types = get_display_labels(self.star.pairs(code_list), code_list)
        if self.slicers is None:
            all_types = types.agg(
                collect_list(struct(code_list.id, code_list.label))
            ).scalar()
            members = self.contexts.withColumn("types", all_types)
            return members.select(
                *self.keys, inline("types"), lit(True).alias("visible")
            )
        slicer = _RANKED_CODE_LISTS[code_list]
        members = self.slicers.select(types, {slicer: code_list.id}, lifted=[slicer])
        members = members.withColumnRenamed(slicer, "visible")
        if self.keys == ["selection_id"]:
            return members
        return lookup(self.contexts, members, ["selection_id"], "inner")

    def _podium(self, code_list: CodeList, name: str) -> DataFrame:
        rank = col("death_rank")
        label = col(code_list.label)
        deaths = col("n_deaths")
        rank_summary = struct(
            F.max(when(rank == 1, label)).alias("first"),
            F.max(when(rank == 2, label)).alias("second"),
            F.sum(when(rank <= 2, deaths)).alias("deaths_of_both"),
            F.max(deaths).alias("most_deaths"),
            F.sum(deaths).alias("all_deaths"),
        )
        return (
            self._ranking(code_list)
            .filter("visible")
            .groupBy(*self.keys)
            .agg(rank_summary.alias(name))
        )


def _own(code_list: CodeList) -> str:
    return f"own_{code_list.id}"


def _compute_additive_measures(incidents: DataFrame) -> DataFrame:
    """Add each incident's additive measures. Counting slots avoids a join with the bridge table."""
    slots = ATTACK_TYPES.slot_ids
    return nullify_duplicate_slots(incidents, slots).withColumns(
        {
            "n_incidents": lit(1),
            "n_deaths": col("n_kills"),
            "n_with_outcome": when(col("hostkid_outcome_id").isNotNull(), 1),
            "n_bridge_rows": count_used_slots(slots),
        }
    )


def _kidnapping_pct() -> Column:
    return (col("n_with_outcome") * 100.0 / col("n_bridge_rows")).alias(
        "kidnapping_pct"
    )


def _top_ranked_columns(name: str) -> list[Column]:
    rank_summary = col(name)
    share = rounded_percent(rank_summary["most_deaths"], rank_summary["all_deaths"])
    return [
        rank_summary["first"].alias(f"top_{name}"),
        format_caption(wording.LEADER_SHARE, share).alias(f"top_{name}_share"),
    ]


def _top_two_columns() -> list[Column]:
    rank_summary = col("attack")
    share = rounded_percent(rank_summary["deaths_of_both"], col("n_deaths_any_target"))
    return [
        format_caption(
            wording.TOP_TWO, rank_summary["first"], rank_summary["second"]
        ).alias("top_two"),
        format_caption(wording.TOP_TWO_SHARE, share).alias("top_two_share"),
    ]
