"""Tests for dashboard measures against hand-calculated results."""

from __future__ import annotations

import pytest
from tallystar.plans.measures import Measures
from tallystar.plans.slicers import Slicers, create_selections
from tallystar.plans.star import StarSchema
from tallystar.schema import ATTACK_TYPES, INCIDENT_COLUMNS, TARGET_TYPES
from tests.comparison import get_physical_plan, rows
from tests.made_up import distinct_reports

# Maps each year to its incidents as (attack type, target type, deaths).
INCIDENTS = {
    2001: [("A", "X", 5), ("B", "X", 3)],
    2002: [("A", "X", 10), ("B", "X", 10), ("C", "X", 5)],
    2003: [("A", "X", 6), ("B", "X", 3), ("C", "X", 1), ("A", "Y", 10)],
}
SELECTIONS = {
    "half": {"years": [2001]},
    "hidden leader": {"years": [2001], "attack_types": ["B"]},
    "tie": {"years": [2002]},
    "one target": {"years": [2003], "target_types": ["X"]},
    "hostages": {"years": [2003]},
    "nothing": {"countries": ["aland", None]},
}


@pytest.fixture(scope="module")
def star(spark):
    records = [
        {
            "year": year,
            "n_kills": deaths,
            "attack_type_id": ord(attack),
            "attack_type": attack,
            "target_type_id": ord(target),
            "target_type": target,
        }
        for year, incidents in INCIDENTS.items()
        for attack, target, deaths in incidents
    ]
    records[-1] |= {
        "hostkid_outcome_id": 1,
        "attack_type2_id": ord("B"),
        "attack_type2": "B",
    }
    records[0] |= {"country_id": 2, "country": "Bland"}
    return StarSchema.from_reports(distinct_reports(spark, *records), INCIDENT_COLUMNS)


@pytest.fixture(scope="module")
def page(spark, star):
    slicers = Slicers(star, create_selections(spark, *SELECTIONS.values()))
    kpi_rows = (
        Measures.per_selection(star, slicers)
        .headlines()
        .orderBy("selection_id")
        .collect()
    )
    return dict(zip(SELECTIONS, kpi_rows, strict=True))


def test_share_rounds_half_up(page):
    assert (page["half"].top_attack, page["half"].top_attack_share) == ("A", "63% ")


def test_filtered_out_top_type_still_ranks_first(page):
    row = page["hidden leader"]
    assert (row.top_attack, row.top_attack_share, row.top_two) == (
        None,
        "100% ",
        " Or B",
    )


def test_tie_for_first_skips_second_rank(page):
    row = page["tie"]
    assert (row.top_attack, row.top_two, row.top_two_share) == ("B", "B Or ", "80%")


def test_top_two_share_denominator_includes_all_target_types(page):
    row = page["one target"]
    assert (row.top_two, row.top_two_share, row.top_target) == ("A Or B", "45%", "X")


def test_kidnapping_rate_divides_by_bridge_row_count(page):
    assert page["hostages"].kidnapping_pct == 20.0
    assert page["half"].kidnapping_pct is None


def test_selection_without_matches_has_null_counts_and_tied_ranks(page):
    assert page["nothing"][1:] == (None, None, None, "C", "% ", "Y", "% ", "C Or ", "%")


def test_per_selection_supports_extra_grouping_columns(spark, star):
    slicers = Slicers(star, create_selections(spark, {"attack_types": ["C"]}))
    measures = Measures.per_selection(star, slicers, by=["calendar_year"])
    assert rows(measures.totals()) == [(1, 2002, 1, 5), (1, 2003, 1, 1)]
    visible_df = measures.ranking(ATTACK_TYPES).filter("visible")
    ranks = rows(visible_df, "calendar_year", "attack_type", "death_rank")
    assert ranks == [(2002, "C", 3), (2003, "C", 3)]


def test_ranks_and_denominators_ignore_current_row_type_filter(spark, star):
    # Deaths in 2003: A 16, B 3, C 1. On target X: A 6, B 3, C 1. On target Y: A 10.
    measures = Measures.per_selection(
        star, Slicers(star, create_selections(spark, {"years": [2003]}))
    )
    columns = ("death_rank", "n_deaths", "top_attack", "top_two", "top_two_share")
    assert rows(measures.by_type(ATTACK_TYPES), "attack_type", *columns) == [
        ("A", 1, 16, "A", "A Or ", "100%"),
        ("B", 2, 3, None, " Or B", "100%"),
        ("C", 3, 1, None, " Or ", "%"),
    ]
    assert rows(measures.by_type(TARGET_TYPES), "target_type", *columns) == [
        ("X", 1, 10, "A", "A Or B", "45%"),
        ("Y", 1, 10, "A", "A Or C", "50%"),
    ]


def test_grouping_columns_can_include_ranked_type(spark, star):
    ranks = Measures.per_group(star, ["attack_type_id"]).ranking(ATTACK_TYPES)
    assert rows(ranks, "attack_type", "death_rank") == [("A", 1), ("B", 2), ("C", 3)]
    slicers = Slicers(
        star, create_selections(spark, {"years": [2003], "target_types": ["X"]})
    )
    measures = Measures.per_selection(
        star, slicers, by=["calendar_year", "target_type_id"]
    )
    assert rows(measures.top_two_attacks()) == [(1, 2003, ord("X"), "A Or B", "45%")]


def test_year_filter_is_pushed_down_to_scan(spark, star):
    slicers = Slicers(
        star, create_selections(spark, {"years": [2002, None]}, {"years": [99999]})
    )
    candidates = slicers.candidates(star.incidents)
    assert "GreaterThanOrEqual(date,2002-01-01)" in get_physical_plan(
        candidates, "formatted"
    )
    assert rows(slicers.select(candidates), "selection_id", "year") == [(1, 2002)] * 3


def test_no_selections_returns_no_rows(spark, star):
    assert (
        Measures.per_selection(star, Slicers(star, create_selections(spark)))
        .totals()
        .count()
        == 0
    )


def test_rejects_unknown_slicer_name(spark):
    with pytest.raises(ValueError, match="no slicer named country"):
        create_selections(spark, {"country": ["Aland"]})
