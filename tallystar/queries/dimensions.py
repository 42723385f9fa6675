"""Jobs that build individual dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.operators.joins import union_all
from tallystar.plans import dimensions, reports
from tallystar.queries.inputs import load_incidents, open_warehouse, load_star
from tallystar.schema import CODE_LISTS, COUNTRIES, CodeList
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse


def calendar_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension and return incident and death totals for each of its dates."""
    dim_dates = open_warehouse(spark, output_dir).replace(
        "dim_dates", dimensions.build_date_dimension(spark)
    )
    return reports.aggregate_by_day(load_incidents(spark, data_dir), dim_dates)


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, ranked by incident count."""
    usage_df = dimensions.code_uses(load_incidents(spark, data_dir), [COUNTRIES])
    return dimensions.build_country_dimension(usage_df).orderBy("rank_terror_attacks")


def dim_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension, with surrogate keys assigned in name order."""
    return dimensions.build_place_dimension(
        load_incidents(spark, data_dir), "state"
    ).orderBy("state_id")


def dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension, with surrogate keys assigned in name order."""
    return dimensions.build_place_dimension(
        load_incidents(spark, data_dir), "city"
    ).orderBy("city_id")


def dim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the group dimension, with totals, ranks and the country where each is most active."""
    return load_star(spark, data_dir, *dimensions.GROUP_COLUMNS)["dim_groups"]


def code_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return regions, target types and subtypes, damage extents and hostage outcomes."""
    single_slot_lists = [
        code_list
        for code_list in CODE_LISTS
        if len(code_list.slots) == 1 and code_list != COUNTRIES
    ]
    return _write_code_dimensions(
        load_incidents(spark, data_dir),
        single_slot_lists,
        open_warehouse(spark, output_dir),
    )


def slot_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the attack types, weapon types and weapon subtypes found in any slot."""
    multi_slot_lists = [
        code_list for code_list in CODE_LISTS if len(code_list.slots) > 1
    ]
    return _write_code_dimensions(
        load_incidents(spark, data_dir),
        multi_slot_lists,
        open_warehouse(spark, output_dir),
    )


def _write_code_dimensions(
    incidents: DataFrame, code_lists: Sequence[CodeList], warehouse: Warehouse
) -> DataFrame:
    usage_df = materialize(dimensions.code_uses(incidents, code_lists), "code-uses")
    snapshot = warehouse.publish(
        {c.table: dimensions.build_code_dimension(usage_df, c) for c in code_lists}
    )
    dimension_dfs = (
        snapshot.read(code_list.table)
        .select(lit(code_list.table), "*")
        .toDF("dimension", "id", "label")
        for code_list in code_lists
    )
    return union_all(dimension_dfs).orderBy("dimension", "id", "label")
