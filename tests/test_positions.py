"""Test that derived columns are joined back to the correct source rows by position."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tallystar.functions.text import folded
from tallystar.operators.positions import POSITION_COLUMN, join_derived_columns
from tallystar.plans import cleaning
from tallystar.session import temporary_bounds, temporary_defaults
from tallystar.sources import sizes
from tests.comparison import rows
from tests.effort import write_splittable_reports
from tests.made_up import make_report


@pytest.mark.parametrize(
    "kept", ["true", "false", "src_row_id % 7 = 3", "src_row_id > 95"]
)
def test_derived_columns_align_across_full_and_empty_splits(
    spark, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(sizes, "SPLIT_BYTES", 4000)
    reports_df = write_splittable_reports(
        spark, tmp_path, [make_report(n) for n in range(100)]
    )
    doubled_id = (col("src_row_id") * 2).alias("double")
    joined_df = join_derived_columns(
        reports_df, lambda df: df.filter(kept).select(POSITION_COLUMN, doubled_id)
    )
    assert rows(joined_df) == rows(reports_df.filter(kept).select("*", doubled_id))


def test_join_preserves_invalid_utf8_and_pre_gregorian_dates(spark):
    # Synthetic edge cases: invalid UTF-8 and a date skipped by the Gregorian calendar reform.
    edge_case_df = spark.sql("SELECT string(X'FF41') AS text, DATE'1582-10-10' AS day")
    joined_df = join_derived_columns(
        edge_case_df, lambda df: df.select(POSITION_COLUMN)
    )
    assert rows(joined_df.selectExpr("hex(text)", "string(day)")) == [
        ("FF41", "1582-10-10")
    ]


def test_deduplication_breaks_id_ties_on_other_columns(spark, tmp_path):
    duplicates = [
        make_report(n, city=str(n), motive=motive)
        for n in (None, 4)
        for motive in "cbad"
    ]
    reports_df = write_splittable_reports(
        spark, tmp_path, [*duplicates, make_report(5, city="4"), make_report(6)]
    )
    incidents = rows(
        cleaning.build_working_table(reports_df), "incident_id", "src_row_id", "motive"
    )
    assert incidents == [(1, None, "a"), (2, 4, "a"), (3, 6, None)]


@pytest.mark.parametrize("unique_ids", [False, True])
def test_canonical_spelling_ignores_dropped_duplicates(
    spark, tmp_path, monkeypatch, unique_ids
):
    monkeypatch.setattr(sizes, "SPLIT_BYTES", 4000)
    names = [f"{town} {n}" for town in ("town", "Town", "TOWN") for n in range(30)]
    records = [
        make_report(n, city=name, n_kills=n // 30 % 2) for n, name in enumerate(names)
    ]
    incidents_df = cleaning.build_working_table(
        write_splittable_reports(spark, tmp_path, records), unique_ids, folded
    )
    assert dict(rows(incidents_df, "src_row_id", "city")) == {
        n: f"Town {n % 30}" for n in range(60)
    }


def test_temporary_bounds_only_lower_settings_and_restore_on_exit(spark):
    configured_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.openCostInBytes"
    with temporary_defaults(spark, {configured_key: "1k"}):
        with temporary_bounds(spark, {configured_key: 2000, unset_key: 2000}):
            assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
                "1024",
                "2000",
            )
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
            "1k",
            None,
        )
