"""Test cleaning rules and star schema tables against hand-computed examples."""

from __future__ import annotations

import datetime
from decimal import Decimal

from tallystar.plans import checks, cleaning, dimensions, patterns
from tallystar.plans.star import StarSchema
from tallystar.schema import ATTACK_TYPES, INCIDENT_COLUMNS, REPORT_SCHEMA, to_ddl
from tests.comparison import rows
from tests.made_up import MINOR_DAMAGE_LABEL, distinct_reports, make_report, table


def make_star(spark, *overrides):
    return StarSchema.from_reports(
        distinct_reports(spark, *overrides), INCIDENT_COLUMNS
    )


def test_deduplication_runs_after_date_repair_and_before_other_rules(spark):
    reports = [
        make_report(2, day=0, motive="second"),
        make_report(1, day=1, motive="first"),
        make_report(3, city="Unknown"),
        make_report(4, city=None),
        make_report(5, day=32),
        make_report(6, region_id=None),
    ]
    incidents_df = cleaning.clean_reports(spark.createDataFrame(table(reports)))
    expected = [(1, "first", None), (3, None, None), (4, None, None)]
    assert rows(incidents_df, "src_row_id", "motive", "city") == expected


def test_damage_is_clamped_and_recoded(spark):
    amounts = [Decimal(-99), Decimal(5), None]
    overrides = (
        {"prop_value": amount, "prop_dam_extent": MINOR_DAMAGE_LABEL}
        for amount in amounts
    )
    reports_df = distinct_reports(spark, *overrides)
    cleaned = rows(
        cleaning.clean_reports(reports_df), "prop_value", "prop_dam_extent_id"
    )
    assert cleaned == [(None, 3), (0, 3), (5, 3)]


def test_incident_ids_are_ordered_by_date_with_nulls_first(spark):
    reports_df = distinct_reports(
        spark, {"day": 2}, {"month": None}, {"day": 1}, {"day": 1}
    )
    id_pairs = rows(
        cleaning.build_working_table(reports_df), "src_row_id", "incident_id"
    )
    assert id_pairs == [(1, 4), (2, 1), (3, 2), (4, 3)]


def test_incident_ids_are_assigned_without_size_estimate(spark):
    in_memory_df = spark.createDataFrame([make_report(5)], to_ddl(REPORT_SCHEMA))
    assert rows(
        cleaning.build_working_table(in_memory_df, unique_ids=True), "incident_id"
    ) == [(1,)]


def test_working_table_is_order_independent_with_duplicate_ids(spark):
    reports = [
        make_report(1, motive="b"),
        make_report(1, motive="a"),
        make_report(1, city="X"),
    ]
    reports.append(make_report(None, day=9))
    forward_rows, reversed_rows = (
        rows(
            cleaning.build_working_table(spark.createDataFrame(table(ordered_reports)))
        )
        for ordered_reports in (reports, reports[::-1])
    )
    assert forward_rows == reversed_rows
    assert [row[0] for row in forward_rows] == [1, 2, 3]


def test_date_dimension_covers_expected_range(spark):
    days = rows(dimensions.build_date_dimension(spark))
    assert len(days) == 18_992
    assert days[0] == (datetime.date(1970, 1, 2), 1970, 1, 2, 6, "Friday")
    assert days[-1] == (datetime.date(2021, 12, 31), 2021, 12, 31, 6, "Friday")


def test_place_ids_have_gaps_and_tied_countries_share_rank(spark):
    places = zip(
        ["a", "a", "a", "b", "c", "c", None], [1, 1, 1, 2, 2, 2, 3], strict=True
    )
    star = make_star(spark, *({"state": state, "country_id": n} for state, n in places))
    assert rows(star["dim_states"]) == [(1, "a"), (4, "b"), (5, "c")]
    ranks = rows(star["dim_countries"], "country_id", "rank_terror_attacks")
    assert ranks == [(1, 1), (2, 1), (3, 3)]


def test_only_known_groups_have_a_prevalent_country(spark):
    other_country = {"country_id": 2, "country": "Bland"}
    overrides = [
        {"group_name": "G"},
        {"group_name": "G", **other_country},
        {"group_name": "Unknown"},
        {},
    ]
    groups = rows(
        make_star(spark, *overrides)["dim_groups"], "group_name_id", "prevalent_country"
    )
    assert groups == [(1, "Aland"), (2, None), (3, None)]


def test_attack_bridge_deduplicates_types_and_keeps_null_first_slot(spark):
    slots = [(2, 2, 2), (2, 3, 3), (2, None, 4), (None, 5, None)]
    star = make_star(
        spark, *(dict(zip(ATTACK_TYPES.slot_ids, s, strict=True)) for s in slots)
    )
    bridge_df = star["bridge_attack_types"]
    expected = [(1, 2), (2, 2), (2, 3), (3, 2), (3, 4), (4, None), (4, 5)]
    assert rows(bridge_df, "incident_id", "attack_type_id") == expected
    assert rows(checks.bridge_count(star.incidents, bridge_df)) == [
        (3, 2, 1, 6, 7, False)
    ]


def test_weapon_bridge_includes_second_slot_only_with_second_attack_type(spark):
    primary_types = {"attack_type_id": 1, "weap_type1_id": 5}
    star = make_star(
        spark,
        {**primary_types, "weap_type2_id": 6},
        {**primary_types, "attack_type2_id": 2},
    )
    assert rows(star["bridge_weapon_types"], "weap_type_id") == [(None,), (5,), (5,)]


def test_deadliest_by_country_requires_details_and_masks_them_for_zero_deaths(spark):
    details = {"city": "Arn", "attack_type_id": 1, "weap_type1_id": 1, "summary": None}
    star = make_star(
        spark,
        {**details, "n_kills": 100, "city": None},
        {**details, "n_kills": 3},
        {**details, "n_kills": 0, "country_id": 2, "country": "Bland"},
        {**details, "n_kills": None, "country_id": 3, "country": "Cland"},
    )
    assert rows(
        star["fact_deadliest_by_country"], "country", "city", "summary", "n_kills"
    ) == [
        ("Aland", "Arn", "No Summary Available", 3),
        ("Bland", "N/A", "N/A", 0),
        ("Cland", "Arn", "No Summary Available", 0),
    ]


def test_campaign_splits_only_when_gap_exceeds_30_days(spark):
    dates = [(1, 1), (1, 31), (3, 3), (3, 3)]
    overrides = (
        {"group_name": "G", "month": month, "day": day} for month, day in dates
    )
    reports_df = distinct_reports(spark, *overrides)
    campaigns = rows(
        patterns.find_campaigns(cleaning.clean_reports(reports_df)),
        "first_date",
        "n_incidents",
    )
    assert campaigns == [(datetime.date(2001, 1, 1), 2), (datetime.date(2001, 3, 3), 2)]
