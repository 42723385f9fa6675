"""Approximate statistics from bounded-size sketches of the raw reports, and sampling for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    split,
    when,
    xxhash64,
)

from tallystar.functions.incidents import is_known
from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import join_null_safe

_DISTINCT_COUNT_COLUMNS = {"cities": "city", "groups": "group_name"}

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def name_sketches(reports_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the known cities and groups per region and reported year."""
    # Hash the names first, because the sketch ignores empty strings.
    sketch_exprs = (
        hll_sketch_agg(when(is_known(column), xxhash64(column)), _SKETCH_BITS).alias(
            name
        )
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return reports_df.groupBy("region_id", "year").agg(
        count("*").alias("n_reports"), *sketch_exprs
    )


def estimate_distinct_names(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct cities and groups overall, per region and per region and year.

    Only the output of ``name_sketches`` is needed.
    """
    rollup_cols = ["region_id", "year"]
    depth = (len(rollup_cols) - bit_count(grouping_id())).alias("depth")
    metrics = {
        "n_reports": F.sum("n_reports"),
        **{
            f"n_{name}": hll_sketch_estimate(hll_union_agg(name))
            for name in _DISTINCT_COUNT_COLUMNS
        },
    }
    rollup_df = sketches_df.rollup(*rollup_cols).agg(
        depth, *(expr.alias(name) for name, expr in metrics.items())
    )
    return rollup_df.select("depth", *rollup_cols, *metrics)


def estimate_casualty_percentiles(
    reports_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the known death and injury counts per attack type."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("value", quantiles, _PERCENTILE_ACCURACY)
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        reports_df.unpivot(
            "attack_type_id", ["n_kills", "n_wounded"], "measure", "value"
        )
        .filter("value >= 0")
        .groupBy("attack_type_id", "measure")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", exploded_estimates.alias("percentile", "estimate"))
        .select("attack_type_id", "measure", "percentile", "n_values", "estimate")
    )


def estimate_frequent_cities(
    reports_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all cities with at least ``min_share`` of the reports, and none with under half that.

    Uses a single-pass frequent-items sketch. Its error stays below a quarter of ``min_share``, so
    a threshold of three quarters of ``min_share`` satisfies both bounds.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    top_k_sql = (
        f"approx_top_k(concat(country_id, ' ', city), {top_k}, {max_items_tracked})"
    )
    item_parts = split("item", " ", 2)
    return (
        reports_df.filter(col("country_id").isNotNull() & is_known("city"))
        .selectExpr(f"{top_k_sql} AS top", "count(*) AS n_total")
        .select(inline("top"), "n_total")
        .filter(col("count") >= col("n_total") * (0.75 * min_share))
        .select(
            item_parts[0].cast("int").alias("country_id"),
            item_parts[1].alias("city"),
            col("count").alias("estimated_reports"),
            "n_total",
        )
    )


def sample_by_country(
    reports_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` reports per country.

    ``weight`` scales the sample back up to the country's total. Rows are selected by hashing
    ``src_row_id``, so the sample does not depend on row order or partitioning.
    """
    sampling_hash = xxhash64(lit(seed), "src_row_id")
    sample_df = top_n_per_group(
        reports_df, ["country_id"], [sampling_hash, "src_row_id"], sample_size
    )
    country_counts_df = reports_df.groupBy("country_id").agg(
        count("*").alias("n_in_country")
    )
    weight = col("n_in_country") / least("n_in_country", lit(sample_size))
    return join_null_safe(
        sample_df, country_counts_df, ["country_id"], "inner"
    ).withColumn("weight", weight)
