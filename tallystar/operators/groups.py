"""Top-N, mode and duplicate detection for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallystar.functions.text import MatchNormalizer, exact
from tallystar.operators.joins import hot_keys, lookup
from tallystar.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order. Null keys form a group.

    For ``n`` up to 1,000, Spark applies the limit in each map task before the shuffle, so even a
    heavily skewed group sends only a few rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {n}")
        .drop("_position")
    )


def mode_per_group(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    normalizer: MatchNormalizer = exact,
) -> DataFrame:
    """Return the value with the highest total weight per group. Ties go to the lowest value."""
    totals = counts.groupBy(*keys, value_col).agg(F.sum(weight_col).alias(weight_col))
    return top_n_per_group(
        totals, keys, [desc(weight_col), normalizer(col(value_col))]
    ).drop(weight_col)


def top_n_rows(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a leading 1-based ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*").orderBy("position")


def mark_duplicates(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add the lowest id (``first_id``) and the count (``n_same_key``) of rows with the same key.

    Both are null for a row whose key is null or unique.
    """
    key_counts = df.groupBy(key).agg(
        F.min(id_col).alias("first_id"), count("*").alias("n_same_key")
    )
    duplicate_keys = materialize(key_counts.filter("n_same_key > 1"), "repeated-keys")
    return lookup(
        df,
        duplicate_keys,
        [key],
        hot=lambda: hot_keys(duplicate_keys, [key], "n_same_key"),
    )
