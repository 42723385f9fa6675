"""Test the report queries against hand-computed results for five synthetic incidents."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallystar.queries import patterns, reports
from tests.comparison import rows
from tests.made_up import make_report, write_tables

COLUMNS = {
    "year": [2001, 2001, 2001, 2003, 2003],
    "month": [1, 1, 3, 1, 1],
    "day": [1, 31, 3, 1, 1],
    "country_id": [1, 1, 1, 1, 2],
    "city": ["Arn", "Arn", "Unknown", None, "Arn"],
    "group_name": ["Heron", "Heron", "Heron", "Unknown", "Quill"],
    "n_kills": [1, 2, None, None, 8],
    "latitude": [-0.5, -0.25, 90.0, 91.0, -0.75],
    "longitude": [1.0, 1.5, 180.0, 0.0, 1.25],
    "prop_value": [*map(Decimal, ["0.10", "0.20", "-99"]), None, None],
    "hostkid_outcome_id": [1, 2, None, 2, 2],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    overrides = [dict(zip(COLUMNS, values)) for values in zip(*COLUMNS.values())]
    records = [
        make_report(n, **fields) for n, fields in enumerate([*overrides, overrides[0]])
    ]
    return write_tables(tmp_path_factory.mktemp("by-hand"), records)


def test_drill_down_distinguishes_null_city_from_subtotal(spark, data_dir):
    drill_down_df = reports.report_place_drill_down(spark, data_dir).filter(
        "depth IN (0, 3, 4)"
    )
    assert rows(
        drill_down_df, "depth", "country_id", "city", "n_incidents", "n_deaths"
    ) == [
        (0, None, None, 5, 11),
        (3, 1, None, 4, 3),
        (3, 2, None, 1, 8),
        (4, 1, None, 2, None),
        (4, 1, "Arn", 2, 3),
        (4, 2, "Arn", 1, 8),
    ]


def test_trends_zero_fill_missing_years_and_rank_ties_equally(spark, data_dir):
    trends_df = reports.report_country_trends(spark, data_dir).filter(
        "year BETWEEN 2001 AND 2003"
    )
    assert rows(trends_df) == [
        (1, 2001, 3, 3, 3, 1),
        (1, 2002, 0, -3, 3, 1),
        (1, 2003, 1, 1, 4, 1),
        (2, 2001, 0, 0, 0, 2),
        (2, 2002, 0, 0, 0, 1),
        (2, 2003, 1, 1, 1, 1),
    ]


def test_cube_counts_distinct_countries_across_years(spark, data_dir):
    cube_df = reports.report_slicer_cube(spark, data_dir).filter(
        "totalled_over IN (7, 15)"
    )
    actual = rows(cube_df, "year", "n_incidents", "n_countries")
    assert actual == [(None, 5, 2), (2001, 3, 1), (2003, 2, 2)]


def test_map_cells_floor_coordinates_and_include_boundary_values(spark, data_dir):
    cells = rows(reports.report_map_cells(spark, data_dir))
    assert cells == [(-1, 1, 3, 11, -0.5, 1.25, 1), (90, 180, 1, None, 90.0, 180.0, 1)]


def test_property_damage_uses_lower_median_of_known_values(spark, data_dir):
    assert rows(reports.report_property_damage(spark, data_dir)) == [
        (1, None, 4, 2, Decimal("0.30"), Decimal("0.10")),
        (2, None, 1, 0, None, None),
    ]


def test_hostage_outcomes_include_group_and_overall_percentages(spark, data_dir):
    assert rows(reports.report_hostage_outcomes(spark, data_dir)) == [
        ("Heron", 1, 1, 1, 50.0, 25.0),
        ("Heron", 2, 1, 2, 50.0, 75.0),
        ("Quill", 2, 1, 8, 100.0, 75.0),
        ("Unknown", 2, 1, None, 100.0, 75.0),
    ]


def test_campaign_continues_at_30_day_gap_and_splits_at_31(spark, data_dir):
    assert rows(patterns.group_campaigns(spark, data_dir)) == [
        ("Heron", date(2001, 1, 1), date(2001, 1, 31), 2, 3, 1),
        ("Heron", date(2001, 3, 3), date(2001, 3, 3), 1, None, 1),
        ("Quill", date(2003, 1, 1), date(2003, 1, 1), 1, 8, 1),
    ]
