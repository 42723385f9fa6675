"""Test that wide rows are not shuffled and that task count, not task size, grows with input."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tallystar.functions.text import folded
from tallystar.models.attack_types import infer_attack_types
from tallystar.models.attribution import attribute_groups
from tallystar.plans.checks import profile_reports
from tallystar.plans.cleaning import build_working_table
from tallystar.sources import sizes
from tallystar.streaming.reports import ingest_csv
from tests import effort, made_up


@pytest.mark.parametrize("unique_ids", [False, True])
def test_cleaning_does_not_shuffle_text(spark, tmp_path, as_if_large, unique_ids):
    reports_df = effort.write_large_text_reports(spark, tmp_path)
    shuffle_bytes = effort.measure_shuffle_bytes(
        spark, lambda: build_working_table(reports_df, unique_ids).collect()
    )
    assert shuffle_bytes < effort.TEXT_BYTES / 10


@pytest.mark.parametrize("unique_ids", [False, True])
def test_name_normalization_does_not_shuffle_text(
    spark, tmp_path, as_if_large, unique_ids
):
    city = expr("if(src_row_id = 7, 'TOWN', 'Town ')")
    effort.write_large_text_reports(spark, tmp_path).withColumn(
        "city", city
    ).write.save(f"{tmp_path}/mixed")
    reports_df = spark.read.load(f"{tmp_path}/mixed")
    incidents = []
    shuffle_bytes = effort.measure_shuffle_bytes(
        spark,
        lambda: incidents.extend(
            build_working_table(reports_df, unique_ids, folded).collect()
        ),
    )
    assert [incident.city for incident in incidents] == [
        "TOWN"
    ] * effort.N_LARGE_TEXT_REPORTS
    assert shuffle_bytes < effort.TEXT_BYTES / 10


@pytest.fixture
def many_splits(spark, tmp_path, monkeypatch):
    """Return synthetic reports whose file is ten times the target input size of an explode task."""
    overrides = {"summary": "A made-up case", "group_name": "Reds", "attack_type_id": 1}
    records = [
        made_up.make_report(n, day=n % 28 + 1, city=f"Town {n}", **overrides)
        for n in range(200)
    ]
    reports_df = effort.write_splittable_reports(spark, tmp_path, records)
    monkeypatch.setattr(
        sizes, "FAN_OUT_BYTES", sizes.estimate_size_bytes(reports_df) // 10
    )
    return reports_df


def test_group_attribution_splits_input_into_small_tasks(spark, tmp_path, many_splits):
    model_path = str(tmp_path / "model")
    assert (
        max(
            effort.count_tasks_by_stage(
                spark, lambda: attribute_groups(many_splits, model_path)
            )
        )
        >= 10
    )


def test_column_profiling_splits_input_into_small_tasks(spark, many_splits):
    cities_df = many_splits.select("city")
    assert (
        max(
            effort.count_tasks_by_stage(
                spark, lambda: profile_reports(cities_df).collect()
            )
        )
        >= 10
    )


def test_attack_type_inference_splits_input_into_small_tasks(
    spark, tmp_path, many_splits
):
    model_path = str(tmp_path / "model")
    assert (
        max(
            effort.count_tasks_by_stage(
                spark, lambda: infer_attack_types(many_splits, model_path)
            )
        )
        >= 10
    )


def test_csv_ingestion_lists_source_directory_in_few_tasks(spark, tmp_path, warehouse):
    for n in range(120):
        partition_dir = tmp_path / "inbox" / f"file_id={n}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "reports.csv").write_bytes(
            made_up.to_csv_bytes([made_up.make_report(n)])
        )
    query = ingest_csv(str(tmp_path / "inbox"), warehouse)
    query.awaitTermination()
    assert warehouse.read("raw_reports").count() == 120
    assert max(effort.count_job_group_tasks(spark, str(query.runId))) < 20
