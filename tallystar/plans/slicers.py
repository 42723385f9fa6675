"""Apply any number of dashboard selections in a single pass over the data.

A selection has one list of values per slicer. A row matches a slicer if the list is null, empty or
contains the row's value, and is selected if it matches all slicers. Evaluating every row against
every selection would require a cross join. Instead, each selection is assigned one bit of a 64-bit
word, each filter value maps to a bitmask of the selections that accept it, and a row's bitmasks are
ANDed. Rows are pre-aggregated by the resulting bitmask, so only a small number of partial
aggregates are exploded to one row per selection.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    monotonically_increasing_id,
)

from tallystar.functions.dates import calendar_year
from tallystar.operators.joins import lookup, union_all
from tallystar.plans.star import StarSchema
from tallystar.schema import (
    ATTACK_TYPES,
    COUNTRIES,
    REGIONS,
    SELECTION_SCHEMA,
    TARGET_TYPES,
    WEAPON_TYPES,
    to_ddl,
)
from tallystar.sources.scratch import materialize

# Slicers that filter by label. A label matches every id it maps to in the dimension table.
LABEL_SLICERS = {
    "regions": REGIONS,
    "countries": COUNTRIES,
    "attack_types": ATTACK_TYPES,
    "target_types": TARGET_TYPES,
    "weapon_types": WEAPON_TYPES,
}

# The incident column that each slicer filters on. Multi-slot codes match on the first slot only.
INCIDENT_SLICERS = {
    "years": "calendar_year",
    "states": "state",
    "cities": "city",
    "group_names": "group_name",
    **{slicer: code_list.slot_ids[0] for slicer, code_list in LABEL_SLICERS.items()},
}

# Working table columns that slicers filter on, and the full set they require, including labels.
SLICER_KEY_COLUMNS = (
    "date",
    *(c for slicer, c in INCIDENT_SLICERS.items() if slicer != "years"),
)
SLICER_INPUT_COLUMNS = (
    *SLICER_KEY_COLUMNS,
    *(c for code_list in LABEL_SLICERS.values() for c in code_list.columns),
)

_WORD_BITS = 64


def create_selections(
    spark: SparkSession, *selections: Mapping[str, Sequence]
) -> DataFrame:
    """Create a selections table from mappings such as ``{"years": [2015]}``. Ids start at 1."""
    unknown_slicers = {slicer for filters in selections for slicer in filters} - set(
        INCIDENT_SLICERS
    )
    if unknown_slicers:
        raise ValueError(
            f"There is no slicer named {', '.join(sorted(unknown_slicers))}."
        )
    rows = [
        {"selection_id": selection_id, **filters}
        for selection_id, filters in enumerate(selections, start=1)
    ]
    return spark.createDataFrame(rows, to_ddl(SELECTION_SCHEMA))


def add_calendar_year(incidents: DataFrame) -> DataFrame:
    """Add ``calendar_year``, the only ``INCIDENT_SLICERS`` column missing from incidents."""
    return incidents.withColumn("calendar_year", calendar_year())


class Slicers:
    """Selections encoded as bitmasks for filtering the tables of a star schema.

    In all methods, ``slicer_columns`` maps each slicer to apply to the column it filters on. String
    columns are compared directly with the selected names or labels; integer columns are compared
    with the selected years or the ids of the selected labels. Slicers in ``lifted`` do not filter
    rows. Each instead adds a boolean column, named after the slicer, that flags matching rows.
    """

    def __init__(self, star: StarSchema, selections: DataFrame):
        self.ids = selections.select("selection_id")
        self._slicers = [
            slicer for slicer in INCIDENT_SLICERS if slicer in selections.columns
        ]
        indexed_df = selections.hint("rebalance").withColumn(
            "slot", monotonically_increasing_id()
        )
        self._selections = materialize(indexed_df, "selections").withColumns(
            {
                "word": expr(f"slot div {_WORD_BITS}"),
                "bit": expr(f"shiftleft(1L, int(slot % {_WORD_BITS}))"),
            }
        )
        self._words = self._summarise_words()
        self._in_use = [
            s for s in self._slicers if any(w[s] != w["all"] for w in self._words)
        ]
        self._accepted = self._accepted_values(star) if self._in_use else None

    def candidates(self, incidents: DataFrame) -> DataFrame:
        """Return the candidate incidents with ``calendar_year`` added.

        If every selection filters by year, a date range predicate prunes the scan.
        """
        if "years" in self._in_use and not any(word["years"] for word in self._words):
            year_range_df = self._selections.agg(
                F.min(array_min("years")), F.max(array_max("years"))
            )
            min_year, max_year = (
                min(max(year or 1, 1), 9999) for year in year_range_df.first()
            )
            start_date = datetime.date(min_year, 1, 1)
            end_date = datetime.date(max_year, 12, 31)
            incidents = incidents.filter(col("date").between(start_date, end_date))
        return add_calendar_year(incidents)

    def select(
        self,
        df: DataFrame,
        slicer_columns: Mapping[str, str] = INCIDENT_SLICERS,
        lifted: Sequence[str] = (),
    ) -> DataFrame:
        """Return each input row once per matching ``selection_id``."""
        return self._hand_out(self._tag(df, slicer_columns, lifted), lifted)

    def aggregate(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
        slicer_columns: Mapping[str, str] = INCIDENT_SLICERS,
        lifted: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the selected rows by ``selection_id``, ``group_by`` and the ``lifted`` flags.

        ``aggregations`` maps columns to ``F.sum``, ``F.min`` or ``F.max``. Each function is applied
        in two stages: first per bitmask, then per selection.
        """
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in aggregations.items()
        ]
        tagged_df = self._tag(df, slicer_columns, lifted)
        partial_df = tagged_df.groupBy("word", "selected", *group_by, *lifted).agg(
            *agg_exprs
        )
        return (
            self._hand_out(partial_df, lifted)
            .groupBy("selection_id", *group_by, *lifted)
            .agg(*agg_exprs)
        )

    def _summarise_words(self) -> list[dict[str, int]]:
        """Collect, per word, bitmasks of all selections and of those not filtering each slicer."""
        unfiltered_masks = [
            expr(f"bit_or(if(array_size({slicer}) > 0, 0L, bit)) AS {slicer}")
            for slicer in self._slicers
        ]
        words_df = self._selections.groupBy("word").agg(
            bit_or("bit").alias("all"), *unfiltered_masks
        )
        return [row.asDict() for row in words_df.collect()] or [
            dict.fromkeys(words_df.columns, 0)
        ]

    def _accepted_values(self, star: StarSchema) -> DataFrame:
        """Map each ``text`` or ``number`` value to its selection bitmask, per word and slicer."""
        stack_args = ", ".join(
            f"'{s}', cast({s} AS array<string>)" for s in self._in_use
        )
        values_df = self._selections.selectExpr(
            "word",
            "bit",
            f"stack({len(self._in_use)}, {stack_args}) AS (slicer, texts)",
        ).select("word", "bit", "slicer", explode("texts").alias("text"))

        null_text = lit(None).cast("string")
        years_df = values_df.filter(col("slicer") == "years")
        value_dfs = [
            values_df.withColumn("number", lit(None).cast("int")),
            years_df.withColumns(
                {"number": col("text").try_cast("int"), "text": null_text}
            ),
        ]
        label_lookups = [
            star.pairs(code_list)
            .toDF("number", "text")
            .withColumn("slicer", lit(slicer))
            for slicer, code_list in LABEL_SLICERS.items()
            if slicer in self._in_use
        ]
        if label_lookups:
            label_ids_df = values_df.join(union_all(label_lookups), ["slicer", "text"])
            value_dfs.append(label_ids_df.withColumn("text", null_text))
        accepted_df = (
            union_all(value_dfs)
            .groupBy("word", "slicer", "text", "number")
            .agg(bit_or("bit").alias("accepting"))
        )
        return materialize(accepted_df, "slicer-values")

    def _tag(
        self, df: DataFrame, slicer_columns: Mapping[str, str], lifted: Sequence[str]
    ) -> DataFrame:
        """Add ``word``, a bitmask of the matching selections, and one bitmask per lifted slicer."""
        word_structs = ", ".join(
            "struct("
            + ", ".join(f"{mask}L AS `{name}`" for name, mask in word.items())
            + ")"
            for word in self._words
        )
        tagged_df = df.withColumn("open", explode(expr(f"array({word_structs})")))
        tagged_df = tagged_df.withColumn("word", col("open.word"))
        dtypes, match_masks = dict(df.dtypes), {}
        for slicer, column in slicer_columns.items():
            if slicer not in self._in_use:
                continue
            value_column = "text" if dtypes[column] == "string" else "number"
            accepted_df = self._accepted.filter(col("slicer") == slicer).selectExpr(
                "word",
                f"{value_column} AS {column}",
                f"accepting AS accepting_{slicer}",
            )
            tagged_df = lookup(tagged_df, accepted_df, ["word", column])
            match_masks[slicer] = f"(open.{slicer} | coalesce(accepting_{slicer}, 0L))"

        filter_masks = [
            "open.all",
            *(mask for slicer, mask in match_masks.items() if slicer not in lifted),
        ]
        return tagged_df.selectExpr(
            *(f"`{column}`" for column in dtypes),
            "word",
            f"{' & '.join(filter_masks)} AS selected",
            *(
                f"{match_masks.get(slicer, 'open.all')} AS {slicer}"
                for slicer in lifted
            ),
        ).filter("selected != 0")

    def _hand_out(self, tagged_df: DataFrame, lifted: Sequence[str]) -> DataFrame:
        """Explode the ``selected`` bitmask into one row per set bit, with its ``selection_id``.

        The index of the n-th set bit is the number of binary digits to its right.
        """
        derived_columns = {
            "slot": col("word") * _WORD_BITS + col("index"),
            **{slicer: getbit(slicer, "index") == 1 for slicer in lifted},
        }
        exploded_df = (
            tagged_df.selectExpr(
                "*", "explode(sequence(1, bit_count(selected))) AS nth"
            )
            .selectExpr(
                "*", "length(substring_index(bin(selected), '1', -nth)) AS index"
            )
            .withColumns(derived_columns)
        )
        joined_df = lookup(
            exploded_df, self._selections.select("slot", "selection_id"), ["slot"]
        )
        return joined_df.drop("slot", "word", "nth", "index", "selected")
