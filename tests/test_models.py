"""Tests that models beat their baselines on holdout data without data leakage."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from tallystar.models import attack_types, attribution, deaths, forecast, names
from tallystar.plans.cleaning import clean_reports
from tallystar.queries import models
from tallystar.queries.inputs import load_incidents
from tests.comparison import assert_tables_equal, run_reference_sql, rows
from tests.made_up import distinct_reports, make_df


@pytest.fixture(scope="module")
def truth(medium_dir):
    return {
        row["src_row_id"]: row
        for row in run_reference_sql("clean_incidents", medium_dir).to_pylist()
    }


def check_and_get_holdout_pairs(predictions, truth, get_label):
    """Assert that only, and all, unlabelled and holdout incidents were scored; return holdout (label, prediction) pairs."""
    actual = rows(predictions)
    assert [row[:2] for row in actual] == sorted(
        (row_id, get_label(incident) is not None)
        for row_id, incident in truth.items()
        if get_label(incident) is None or (incident["day"] or 0) >= 25
    )
    assert all(prediction is not None for _, _, prediction in actual)
    return [
        (get_label(truth[row_id]), prediction)
        for row_id, is_holdout, prediction in actual
        if is_holdout
    ]


def test_group_attribution_beats_per_country_majority_baseline(
    spark, medium_dir, truth, warehouse
):
    predictions = models.attribute_unknown_groups(spark, medium_dir, warehouse.root)
    pairs = check_and_get_holdout_pairs(
        predictions,
        truth,
        lambda i: None if i["group_name"] == "Unknown" else i["group_name"],
    )
    metrics = warehouse.read("group_attribution_quality").first()
    assert metrics.accuracy == pytest.approx(statistics.mean(a == b for a, b in pairs))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.1


def test_attack_type_inference_from_summaries_beats_baseline(
    spark, medium_dir, truth, warehouse
):
    predictions = models.infer_missing_attack_type(spark, medium_dir, warehouse.root)
    with_summary = {
        n: incident for n, incident in truth.items() if incident["summary"] is not None
    }
    pairs = check_and_get_holdout_pairs(
        predictions, with_summary, lambda incident: incident["attack_type_id"]
    )
    metrics = warehouse.read("attack_type_inference_quality").first()
    assert metrics.accuracy == pytest.approx(statistics.mean(a == b for a, b in pairs))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.25


def test_death_imputation_beats_mean_baseline(spark, medium_dir, truth, warehouse):
    def get_label(incident):
        count = incident["n_kills"]
        return None if count is None or count < 0 else count

    predictions = models.impute_missing_deaths(spark, medium_dir, warehouse.root)
    pairs = check_and_get_holdout_pairs(predictions, truth, get_label)
    rmsle = math.sqrt(
        statistics.mean((math.log1p(a) - math.log1p(b)) ** 2 for a, b in pairs)
    )
    metrics = warehouse.read("death_imputation_quality").first()
    assert metrics.rmse == pytest.approx(rmsle)
    assert metrics.rmse <= 0.75 * metrics.baseline_rmse

    unseen_df = distinct_reports(
        spark, {"attack_type_id": -5, "n_wounded": 2**31 - 1}, {"year": None}
    )
    estimates = rows(
        deaths.predict(PipelineModel.load(metrics.model_path), unseen_df), "prediction"
    )
    assert all(0 <= estimate < 50 for (estimate,) in estimates)


@pytest.mark.parametrize(
    ("learn", "column", "altered"),
    [
        (
            attribution.attribute_groups,
            "group_name",
            "if(group_name != 'Unknown', 'Leak', NULL)",
        ),
        (deaths.impute_deaths, "n_kills", "if(n_kills >= 0, 999, NULL)"),
        (attack_types.infer_attack_types, "attack_type_id", "attack_type_id + 100"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, learn, column, altered
):
    incidents = load_incidents(spark, awkward_dir)
    relabelled_df = incidents.withColumn(
        column, expr(f"if(day >= 25, {altered}, {column})")
    )
    expected = learn(incidents, str(tmp_path / "honest")).predictions
    assert_tables_equal(
        learn(relabelled_df, str(tmp_path / "tampered")).predictions, expected
    )


@pytest.mark.parametrize(
    ("learn", "label"),
    [
        (attribution.attribute_groups, {"group_name": "G"}),
        (deaths.impute_deaths, {"n_kills": 4}),
        (attack_types.infer_attack_types, {"attack_type_id": 4}),
    ],
)
def test_models_handle_zero_or_one_training_row(spark, tmp_path, learn, label):
    rows_to_score = [{**label, "day": 25}, {"summary": "", "country_id": 9}]
    untrained = learn(
        clean_reports(distinct_reports(spark, *rows_to_score)), str(tmp_path / "none")
    )
    assert rows(untrained.predictions) == [(1, True, None), (2, False, None)]

    trained = learn(
        clean_reports(distinct_reports(spark, *rows_to_score, label)),
        str(tmp_path / "one"),
    )
    (expected_label,) = map(pytest.approx, label.values())
    assert rows(trained.predictions) == [
        (1, True, expected_label),
        (2, False, expected_label),
    ]


def test_attack_type_prediction_uses_full_summary_and_ignores_case(spark):
    examples = [("a fire in the straße", 1)] * 20 + [("a blast", 2)] * 21
    word_weights = attack_types.fit_word_weights(
        make_df(spark, "summary string, label int", examples), {1: 20, 2: 21}
    )
    texts = ["unseen " * 5000 + "fire", "STRASSE", "Blast!", ""]
    summaries = make_df(spark, "n int, summary string", enumerate(texts))
    predictions = attack_types.predict(word_weights, summaries, "n")
    assert rows(predictions) == [(0, 1), (1, 1), (2, 2), (3, 2)]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_clusters_are_compact_and_assign_points_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    by_region = defaultdict(list)
    incidents = run_reference_sql("clean_incidents", data_dir)
    for region, lat, lon in rows(incidents, "region_id", "latitude", "longitude"):
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            by_region[region].append((lat, lon))
    points = np.concatenate(list(by_region.values()))

    centroids = np.array(rows(models.cluster_incident_locations(spark, data_dir)))
    squared_distances = ((points[:, None] - centroids[None, :, 1:3]) ** 2).sum(axis=2)
    assert len(centroids) <= 40
    assert (
        np.bincount(squared_distances.argmin(axis=1)).tolist()
        == centroids[:, 3].tolist()
    )
    assert centroids[:, 4].sum() == pytest.approx(squared_distances.min(axis=1).sum())
    within_region_sse = sum(
        np.var(p, axis=0).sum() * len(p) for p in by_region.values()
    )
    assert centroids[:, 4].sum() <= within_region_sse / 2


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, truth):
    counts = Counter(
        (i["region_id"], i["date"].year, i["date"].month)
        for i in truth.values()
        if i["date"]
    )
    forecasts = rows(models.forecast_region_incidents(spark, medium_dir))
    assert [row[:4] for row in forecasts] == [
        (region, month, counts[region, 2021, month], counts[region, 2020, month])
        for region in sorted({key[0] for key in counts})
        for month in range(1, 13)
    ]
    assert sum(abs(row[4] - row[2]) for row in forecasts) < sum(
        abs(row[3] - row[2]) for row in forecasts
    )


def test_forecast_captures_trend_and_seasonality_without_lookahead(spark):
    def make_incidents(end_year):
        return spark.range(2010 * 12, (end_year + 1) * 12).selectExpr(
            "1 AS region_id",
            "make_date(id div 12, id % 12 + 1, 5) AS date",
            "explode(sequence(1, (id div 12 - 2005) * if(id % 12 = 6, 30, 10))) AS n",
        )

    predictions = forecast.forecast_regions(make_incidents(2021)).predictions
    assert all(
        row.forecast == pytest.approx(row.actual, rel=0.02)
        for row in predictions.collect()
    )
    without_holdout = forecast.forecast_regions(make_incidents(2020)).predictions
    assert_tables_equal(without_holdout.drop("actual"), predictions.drop("actual"))


@pytest.mark.parametrize("peak", [6, 20])
def test_forecast_captures_large_seasonal_peak(spark, peak):
    incidents = spark.range(2005 * 12, 2022 * 12).selectExpr(
        "1 AS region_id",
        "make_date(id div 12, id % 12 + 1, 5) AS date",
        f"explode(sequence(1, if(id % 12 = 6, {peak}, 1) * 30 + hash(id) % 6)) AS n",
    )
    metrics = forecast.forecast_regions(incidents).quality.first()
    assert metrics.mean_absolute_error <= 1.1 * metrics.baseline_mean_absolute_error


def test_short_names_merge_only_when_coordinates_match(spark):
    # Synthetic towns: "Arm" and "An" are typos of "Arn", while "Orn" has different coordinates.
    records = [
        *[("Arn", 5.0)] * 9,
        ("Arm", 5.0),
        ("An", 5.0),
        ("Orn", 6.0),
        ("Ern", None),
    ]
    incidents = make_df(spark, "city string, latitude double", records).selectExpr(
        "*", "7D AS longitude", "1 AS country_id", "'North' AS state"
    )
    merged = names.name_variants(incidents, ["city"]).filter("relation = 'misspelt'")
    assert rows(merged, "name", "canonical_name") == [("An", "Arn"), ("Arm", "Arn")]


def test_forecast_is_robust_to_single_outlier(spark):
    incidents = spark.range(1990 * 12, 2022 * 12).selectExpr(
        "1 AS region_id",
        "make_date(id div 12, id % 12 + 1, 5) AS date",
        "explode(sequence(1, if(id = 2019 * 12, 20000, 50))) AS n",
    )
    assert forecast.forecast_regions(incidents).quality.first().mean_absolute_error < 3


@pytest.mark.parametrize(
    "job",
    [
        models.cluster_incident_locations,
        models.forecast_region_incidents,
        models.resolve_name_variants,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_variants_resolve_to_canonical_name_without_false_matches(spark):
    # Maps each synthetic name to (incident count, country ID, expected relation).
    cities = {
        "Port Zéval": (40, 1, "canonical"),
        " port  ze\u0301val\u00a0": (2, 2, "restyled"),
        "PORT-ZEVAL": (1, 1, "restyled"),
        "Port Zval": (1, 1, "misspelt"),
        "Port Zevall": (1, 1, "misspelt"),
        "Prot Zéval": (1, 1, "misspelt"),
        "Port Zéwal": (1, 1, "misspelt"),
        "Fort Zéval": (30, 1, "canonical"),
        "Port Zével": (1, 3, "canonical"),
        "Camp 12": (9, 1, "canonical"),
        "Camp 13": (1, 1, "canonical"),
        "Camp 121": (1, 1, "canonical"),
        "Arn": (9, 1, "canonical"),
        "Orn": (1, 1, "canonical"),
        "": (1, 1, "canonical"),
    }
    records = [
        (name, country) for name, (n, country, _) in cities.items() for _ in range(n)
    ]
    incidents = make_df(
        spark, "city string, country_id int", [*records, (None, 1)]
    ).selectExpr("*", "string(NULL) AS state", "string(NULL) AS group_name")
    variants = names.name_variants(incidents)
    assert dict(rows(variants, "name", "relation")) == {
        name: c[2] for name, c in cities.items()
    }
    merged = variants.filter("relation != 'canonical'")
    assert set(rows(merged, "canonical_name", "n_merged")) == {("Port Zéval", 47)}
    canonical_df = names.with_canonical_names(incidents, variants)
    assert canonical_df.filter("city = 'Port Zéval'").count() == 47


def test_merging_variants_can_change_group_ranking(spark):
    # Synthetic groups; one has deliberate formatting and spelling variants.
    raw_names = ["Heron Band"] * 4 + ["heron band ", "Hron Band"] + ["Quill Wing"] * 5
    raw_names += ["Unknown", "Unknown", "unknown"]
    incidents = make_df(spark, "group_name string", zip(raw_names))
    ranks = names.merged_group_ranks(
        incidents.selectExpr("*", "1 AS country_id", "2 AS n_kills")
    )
    assert rows(ranks) == [(1, "Heron Band", 6, 12, 2), (2, "Quill Wing", 5, 10, 0)]
