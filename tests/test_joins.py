"""Tests that lookups match a plain join under every join strategy."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tallystar.operators import joins
from tallystar.operators.joins import (
    hot_keys,
    join_null_safe,
    lookup,
    ordered_join,
    sparse_lookup,
)
from tests.comparison import get_physical_plan, rows
from tests.made_up import make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: 80% identical rows with key 0, and 10% null keys."""
    key_expr = "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN id END AS key"
    return spark.range(0, 4000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def labels(spark):
    pairs = [(0, "hot"), (0, "also hot"), (8, "cold"), (None, "none"), (-1, "unused")]
    return make_df(spark, "key int, label string", pairs)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, as_if_large, how):
    assert rows(lookup(skewed, labels, ["key"], how)) == rows(
        skewed.join(labels, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join_with_undersized_filter(
    skewed, labels, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    joined = sparse_lookup(skewed, labels, ["key"], how)
    assert rows(joined) == rows(skewed.join(labels, "key", how))


def test_ordered_join_returns_matches_sorted_by_key(spark, as_if_large):
    left = make_df(spark, "key int, a int", [(3, 1), (None, 2), (1, 3), (2, 4)])
    right = make_df(spark, "key int, b int", [(1, None), (9, 6), (3, 7), (None, 8)])
    joined = ordered_join(left, right, ["key"]).collect()
    assert [*map(tuple, joined)] == [(None, 2, 8), (1, 3, None), (3, 1, 7)]


def test_null_safe_lookup_matches_null_keys(skewed, labels, as_if_large):
    joined = lookup(skewed, labels, ["key"], null_safe=True)
    assert joined.filter("label = 'none'").count() == 400


def test_hot_key_is_spread_across_partitions(skewed, labels, as_if_large):
    assert hot_keys(skewed, ["key"]).num_rows == 1
    joined = lookup(skewed, labels, ["key"]).withColumn("task", spark_partition_id())
    assert joined.filter("key = 0").select("task").distinct().count() > 1


def test_small_table_is_broadcast_without_shuffle(skewed, labels):
    plan = get_physical_plan(lookup(skewed, labels, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_null_safe_full_outer_join_keeps_keys_from_both_sides(spark):
    left = make_df(spark, "key int, a int", [(None, 1), (1, 2)])
    right = make_df(spark, "key int, b int", [(None, 3), (2, 4)])
    joined = join_null_safe(left, right, ["key"], "full")
    assert rows(joined) == [(None, 1, 3), (1, 2, None), (2, None, 4)]
