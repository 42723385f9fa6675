"""Tests that each built-in job matches its reference SQL definition."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from tallystar import queries
from tallystar.queries import definitions
from tests.comparison import assert_tables_equal, run_reference_sql

JOBS = {
    name: job
    for module_info in pkgutil.iter_modules(queries.__path__, "tallystar.queries.")
    for name, job in inspect.getmembers(
        importlib.import_module(module_info.name), inspect.isfunction
    )
    if job.__module__ == module_info.name and definitions.exists(name)
}

SORTED_BY = {
    "dim_countries": ["rank_terror_attacks"],
    "dim_states": ["state_id"],
    "dim_cities": ["city_id"],
    "code_dimensions": ["dimension", "id"],
    "slot_dimensions": ["dimension", "id"],
    "fact_incidents": ["incident_id"],
    "deadliest_leaderboards": ["board", "place"],
    "check_group_mapping": ["group_name_id"],
    "check_group_totals": ["group_name_id"],
    "report_top_countries": ["position"],
    "report_top_groups": ["position"],
}


def assert_job_matches_sql(spark, name, data_dir):
    result = JOBS[name](spark, data_dir).toArrow()
    assert_tables_equal(result, run_reference_sql(name, data_dir))
    sort_keys = [
        [(row[column] is not None, row[column]) for column in SORTED_BY.get(name, [])]
        for row in result.to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clean_incidents",
        "global_view_page",
        "country_view_page",
        "group_view_page",
        "link_related_reports",
        "hotspot_areas",
    ],
)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_audit",
        "profile_report_columns",
        "check_foreign_keys",
        "global_view_page",
        "measure_titles",
        "hotspot_areas",
        "stream_hourly_changes",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    ["fact_incidents", "dim_groups", "rejected_reports", "deadliest_leaderboards"],
)
def test_matches_sql_with_large_table_query_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_job_matches_sql(spark, name, awkward_dir)
