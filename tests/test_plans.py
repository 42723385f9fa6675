"""Test physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallystar.plans import cleaning
from tallystar.queries import checks, dashboard, facts, reports
from tallystar.sources.tables import read_reports
from tests.comparison import get_physical_plan


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(cleaning.clean_reports(read_reports(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_report_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(
        reports.report_group_by_year(spark, small_dir), "formatted"
    )
    assert "PushedFilters: [IsNotNull(country_id), IsNotNull(region_id)]" in plan
    assert "motive" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "summary" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("unique_ids", [False, True])
def test_working_table_plan_avoids_text_and_single_partition_shuffles(
    spark, small_dir, as_if_large, unique_ids
):
    incidents_df = cleaning.build_working_table(
        read_reports(spark, small_dir), unique_ids
    )
    plan = get_physical_plan(incidents_df, "formatted")
    assert (
        sum(
            "summary" in columns
            for columns in re.findall(r"\) Exchange\nInput.*", plan)
        )
        == 0
    )
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        dashboard.selected_incidents,
        dashboard.measures_by_country_year,
        checks.check_bridge_count,
    ],
)
def test_plan_has_no_cartesian_joins_nested_loops_or_python_udfs(spark, small_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(job(spark, small_dir))
    )


@pytest.fixture
def written(monkeypatch):
    """Record the path of every Parquet table a test writes, including intermediate tables."""
    paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return paths


@pytest.mark.parametrize(
    ("job", "shows_text"),
    [
        (dashboard.country_view_page, False),
        (dashboard.report_weapon_mix, False),
        (facts.deadliest_leaderboards, False),
        (facts.fact_deadliest_by_country, True),
        (facts.fact_deadliest_by_group, True),
        (dashboard.group_view_page, True),
    ],
)
def test_free_text_is_materialized_only_for_output_rows(
    spark, awkward_dir, written, job, shows_text
):
    n_output_rows = job(spark, awkward_dir).count()
    for materialized_df in map(spark.read.parquet, written):
        if {"summary", "weap_detail"} & set(materialized_df.columns):
            assert shows_text and materialized_df.count() <= n_output_rows


def test_rejected_reports_are_prefiltered_before_join(spark, awkward_dir, as_if_large):
    plan = get_physical_plan(
        cleaning.rejected_reports(read_reports(spark, awkward_dir))
    )
    assert "bit_or" in plan and "sha2" not in plan
