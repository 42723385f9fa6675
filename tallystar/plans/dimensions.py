"""Dimension tables of the star schema.

Code lists, including countries, have low cardinality regardless of the number of incidents. States,
cities and groups are free text and grow with the data, so they are sorted and numbered in parallel.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    row_number,
)

from tallystar.functions.dates import CALENDAR_END, CALENDAR_START, calendar_attributes
from tallystar.functions.incidents import is_known, totals
from tallystar.functions.text import MatchNormalizer, exact
from tallystar.operators.groups import mode_per_group
from tallystar.operators.joins import lookup
from tallystar.operators.ordering import with_global_row_number, with_preceding_total
from tallystar.schema import COUNTRIES, CodeList

# Working table columns required to build the group dimension.
GROUP_COLUMNS = ("group_name", "n_kills", *COUNTRIES.columns)


def build_date_dimension(
    spark: SparkSession,
    start: datetime.date = CALENDAR_START,
    end: datetime.date = CALENDAR_END,
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive, with date parts and weekday."""
    day_offsets_df = spark.range(0, (end - start).days + 1, numPartitions=1)
    dates_df = day_offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    )
    return dates_df.withColumns(calendar_attributes())


def code_uses(
    df: DataFrame, code_lists: Sequence[CodeList], matching: MatchNormalizer = exact
) -> DataFrame:
    """Count each (``code_list``, ``id``, ``label``) across all slots in a single pass."""
    stack_rows = [
        f"'{code_list.label}', {slot}_id, {slot}"
        for code_list in code_lists
        for slot in code_list.slots
    ]
    usage_df = (
        df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (code_list, id, label)"
        )
        .groupBy("code_list", "id", "label")
        .agg(count("*").alias("n_uses"))
    )
    if matching is exact:
        return usage_df
    canonical_label = F.min("label").over(
        Window.partitionBy("code_list", matching(col("label")))
    )
    grouped = usage_df.withColumn("label", canonical_label).groupBy(
        "code_list", "id", "label"
    )
    return grouped.agg(F.sum("n_uses").alias("n_uses"))


def build_code_dimension(usage_df: DataFrame, code_list: CodeList) -> DataFrame:
    """Return the distinct (id, label) pairs of a code list. An id with two labels keeps both rows."""
    return _filter_code_usage(usage_df, code_list).drop("n_uses")


def build_country_dimension(usage_df: DataFrame) -> DataFrame:
    """Return the country (id, label) pairs, ranking each id by incident count. Ties share a rank."""
    country_window = Window.partitionBy("country_id")
    # An unpartitioned window is safe here: it processes the few country labels, not the incidents.
    higher_count_window = Window.orderBy(desc("n_incidents")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    counts_df = _filter_code_usage(usage_df, COUNTRIES).withColumns(
        {
            "n_incidents": F.sum("n_uses").over(country_window),
            "is_first_label": row_number().over(country_window.orderBy("country")) == 1,
        }
    )
    rank = count_if("is_first_label").over(higher_count_window) + 1
    return counts_df.select(
        "country_id", "country", rank.cast("int").alias("rank_terror_attacks")
    )


def get_display_labels(
    dimension_df: DataFrame, code_list: CodeList, matching: MatchNormalizer = exact
) -> DataFrame:
    """Return the maximum label for each id, so that joining labels never duplicates fact rows."""
    non_null_df = dimension_df.filter(col(code_list.id).isNotNull())
    max_label = max_by(code_list.label, matching(col(code_list.label)))
    return non_null_df.groupBy(code_list.id).agg(max_label.alias(code_list.label))


def build_place_dimension(
    incidents_df: DataFrame, place_col: str, matching: MatchNormalizer = exact
) -> DataFrame:
    """Return the distinct names in ``place_col``, with ids assigned in name order.

    An id is 1 + the number of incidents whose name sorts earlier, so ids have gaps and change with
    the data. Places with the same name in different countries share an id.
    """
    name_counts_df = (
        incidents_df.filter(col(place_col).isNotNull()).groupBy(place_col).count()
    )
    cumulative_df = with_preceding_total(
        name_counts_df, [matching(col(place_col))], "count", "earlier"
    )
    return cumulative_df.select(
        (col("earlier") + 1).alias(f"{place_col}_id"), place_col
    )


def build_group_profiles(
    incidents_df: DataFrame, countries_df: DataFrame, matching: MatchNormalizer = exact
) -> DataFrame:
    """Return totals per group and, for known groups, the country label with the most incidents."""
    known_df = incidents_df.filter(is_known("group_name", matching))
    country_counts_df = known_df.groupBy("group_name", "country_id").count()
    labels_df = countries_df.select(
        "country_id", col("country").alias("prevalent_country")
    )
    labelled_df = lookup(country_counts_df, labels_df, ["country_id"], "inner")
    top_country_df = mode_per_group(
        labelled_df, ["group_name"], "prevalent_country", "count", matching
    )
    return (
        incidents_df.groupBy("group_name")
        .agg(*totals())
        .join(top_country_df, "group_name", "left")
    )


def build_group_dimension(
    incidents_df: DataFrame, countries_df: DataFrame, matching: MatchNormalizer = exact
) -> DataFrame:
    """Return all groups, including ``Unknown`` and null, ranked by incident count and by deaths."""
    groups_df = build_group_profiles(incidents_df, countries_df, matching)
    normalized_name = matching(col("group_name"))
    groups_df = with_global_row_number(
        groups_df, [desc_nulls_last("n_deaths"), normalized_name], "by_deaths"
    )
    groups_df = with_global_row_number(
        groups_df, [desc("n_incidents"), normalized_name], "group_name_id"
    )
    return groups_df.select(
        "group_name_id",
        "group_name",
        col("n_incidents").alias("n_terror_attacks"),
        "n_deaths",
        col("group_name_id").cast("int").alias("rank_n_terror_attacks"),
        col("by_deaths").cast("int").alias("rank_n_deaths"),
        "prevalent_country",
    )


def _filter_code_usage(usage_df: DataFrame, code_list: CodeList) -> DataFrame:
    is_allowed_id = lit(code_list.keeps_null_id) | col("id").isNotNull()
    return usage_df.filter(
        (col("code_list") == code_list.label) & is_allowed_id
    ).select(
        col("id").alias(code_list.id), col("label").alias(code_list.label), "n_uses"
    )
