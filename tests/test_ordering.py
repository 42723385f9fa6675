"""Test distributed row numbers, running totals, ranks and medians against plain Python."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import desc, desc_nulls_last

from tallystar.operators import ordering
from tallystar.operators.groups import top_n_per_group, mode_per_group, top_n_rows
from tests.comparison import rows
from tests.made_up import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id int, team string, value int, weight bigint"


@pytest.fixture(scope="module")
def records():
    """Return skewed records in which one team spans several range partitions."""
    rng = random.Random(1)
    teams = [None, "a", "z"] + ["hot"] * 7
    values = [None, -3, *range(40)]
    return [
        (n, rng.choice(teams), rng.choice(values), rng.randint(1, 9))
        for n in range(400)
    ]


def test_global_row_number_is_ordered_across_partitions(spark, records):
    order = [desc_nulls_last("value"), "id"]
    numbered_df = ordering.with_global_row_number(
        make_df(spark, SCHEMA, records), order, "n", start=10
    )
    expected = sorted(records, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert rows(numbered_df, "n", "id") == [
        (n, r[0]) for n, r in enumerate(expected, start=10)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert (
        ordering.with_global_row_number(make_df(spark, SCHEMA, []), ["id"], "n").count()
        == 0
    )


def test_preceding_total_accumulates_across_partitions(spark, records):
    totals_df = ordering.with_preceding_total(
        make_df(spark, SCHEMA, records), ["id"], "weight", "before"
    )
    expected = itertools.accumulate((r[3] for r in records[:-1]), initial=0)
    assert rows(totals_df, "id", "before") == list(enumerate(expected))


def test_position_and_lead_handle_groups_spanning_partitions(spark, records):
    result_df = ordering.with_position_and_lead(
        make_df(spark, SCHEMA, records), ["team"], ["id"], "value"
    )
    expected = []
    for team in {r[1] for r in records}:
        team_records = [r for r in records if r[1] == team]
        lead_values = [r[2] for r in team_records[1:]] + [None]
        expected += zip((r[0] for r in team_records), itertools.count(1), lead_values)
    assert rows(result_df, "id", "position", "next") == sorted(expected)


def test_lower_median_matches_exact_weighted_median(spark, records):
    non_null_records = [r for r in records if r[2] is not None] + [
        (0, "pair", 1, 1),
        (0, "pair", 2, 1),
    ]
    medians_df = ordering.lower_median(
        make_df(spark, SCHEMA, non_null_records), ["team"], "value", "weight"
    )
    assert dict(rows(medians_df)) == {
        team: statistics.median_low(
            r[2] for r in non_null_records if r[1] == team for _ in range(r[3])
        )
        for team in {r[1] for r in non_null_records}
    }


def test_rank_descending_ranks_ties_equally_and_nulls_last(spark):
    scores_df = make_df(
        spark, "team string, value int", [("a", v) for v in (5, 5, -2, None, None)]
    )
    ranked_df = ordering.rank_descending(scores_df, ["team"], "value", "rank")
    assert rows(ranked_df, "rank", "value") == [
        (1, 5),
        (1, 5),
        (3, -2),
        (4, None),
        (4, None),
    ]


def test_top_n_and_mode_select_expected_rows(spark):
    votes_df = make_df(
        spark,
        SCHEMA,
        [(1, None, 7, 1), (2, None, 8, 1), (3, "a", 9, 1), (4, "a", None, 1)],
    )
    assert rows(top_n_per_group(votes_df, ["team"], [desc("id")]), "id") == [(2,), (4,)]
    assert rows(mode_per_group(votes_df, ["team"], "value", "weight")) == [
        (None, 7),
        ("a", None),
    ]
    assert rows(top_n_rows(votes_df, [desc("value")], 2), "position", "id") == [
        (1, 3),
        (2, 2),
    ]
