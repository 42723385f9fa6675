"""Tests that sketches stay within their error bounds and samples are unbiased and deterministic."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallystar.plans.estimates import sample_by_country, estimate_frequent_cities
from tallystar.queries import estimates
from tallystar.sources.tables import read_reports
from tests.comparison import rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_rows(data_dir, *columns):
    return rows(pq.read_table(Path(data_dir, "incident_reports.parquet")), *columns)


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, data_dir
):
    groups = defaultdict(list)
    for region, year, *names in read_raw_rows(
        data_dir, "region_id", "year", "city", "group_name"
    ):
        for key in ((0, None, None), (1, region, None), (2, region, year)):
            groups[key].append(names)
    actual = rows(estimates.approx_distinct_cities_and_groups(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        columns = zip(*groups[row[:3]], strict=True)
        exact_counts = [len(set(names) - {None, "Unknown"}) for names in columns]
        assert row[4:] == pytest.approx(exact_counts, rel=0.05)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for attack_type, *counts in read_raw_rows(
        data_dir, "attack_type_id", "n_kills", "n_wounded"
    ):
        for measure, count in zip(("n_kills", "n_wounded"), counts, strict=True):
            if count is not None and count >= 0:
                values[attack_type, measure].append(count)
    actual = rows(estimates.approx_casualty_percentiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*key, p) for key in values for p in (50, 90, 99)
    }
    for attack_type, measure, percentile, n, estimate in actual:
        observed = values[attack_type, measure]
        assert n == len(observed) and estimate in observed
        assert (
            sum(value < estimate for value in observed)
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= estimate for value in observed)
            >= (percentile / 100 - 0.001) * n - 1
        )


def test_frequent_cities_include_heavy_hitters_and_exclude_rare_cities(spark, data_dir):
    cities = read_raw_rows(data_dir, "country_id", "city")
    counts = Counter(
        c for c in cities if c[0] is not None and c[1] not in (None, "Unknown")
    )
    total = counts.total()
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_frequent_cities(spark, data_dir))
    }
    assert set(actual) >= {city for city, n in counts.items() if n >= 0.002 * total}
    for city, (estimate, n_total) in actual.items():
        assert counts[city] >= 0.001 * total and n_total == total
        assert abs(estimate - counts[city]) <= 0.001 * total


def test_finds_frequent_city_when_cardinality_exceeds_sketch_capacity(spark):
    city_expr = "CASE WHEN id % 500 = 0 THEN 'A b' WHEN id % 1100 = 1 THEN 'Rare' ELSE string(id) END"
    reports = spark.range(0, 500_000, numPartitions=4).selectExpr(
        "-1 country_id", f"{city_expr} city"
    )
    assert rows(estimate_frequent_cities(reports)) == [
        (-1, "A b", pytest.approx(1000, abs=500), 500_000)
    ]


def test_stratified_sample_has_up_to_twenty_reports_per_country(
    spark, data_dir, tmp_path
):
    reports = read_raw_rows(
        data_dir, "src_row_id", "country_id", "year", "city", "n_kills"
    )
    sizes = Counter(report[1] for report in reports)
    sample = rows(
        estimates.sample_reports_for_review(spark, data_dir, str(tmp_path / "sample"))
    )
    assert Counter(row[1] for row in sample) == {
        c: min(n, 20) for c, n in sizes.items()
    }
    assert len({row[:5] for row in sample} & set(reports)) == len(sample)
    assert all(
        row[5:] == (sizes[row[1]], sizes[row[1]] / min(sizes[row[1]], 20))
        for row in sample
    )
    written_df = spark.read.csv(str(tmp_path / "sample"), header=True)
    assert written_df.columns[0] == "src_row_id" and written_df.count() == len(sample)


def test_sample_is_unbiased_and_independent_of_row_order(spark, medium_dir):
    reports = read_reports(spark, medium_dir).select("country_id", "src_row_id")
    sample = rows(sample_by_country(reports), "country_id", "src_row_id")
    assert (
        rows(sample_by_country(reports.repartition(7)), "country_id", "src_row_id")
        == sample
    )
    ids = defaultdict(list)
    for country, src_row_id in rows(reports):
        ids[country].append(src_row_id)
    percent_ranks = [
        ids[c].index(n) / (len(ids[c]) - 1) for c, n in sample if len(ids[c]) > 20
    ]
    assert statistics.mean(percent_ranks) == pytest.approx(0.5, abs=0.03)
