"""Holdout splitting and evaluation helpers shared by the imputation models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, equal_null, lit

from tallystar.sources.scratch import materialize

# Labelled incidents on or after this day of the month are held out for evaluation.
FIRST_HELD_OUT_DAY = 25


@dataclass(frozen=True)
class HoldoutSplit:
    """Incidents with a ``label`` column, split into training rows and rows to score."""

    training: DataFrame
    targets: DataFrame


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and one row of evaluation metrics for it and a naive baseline."""

    predictions: DataFrame
    quality: DataFrame


def split(
    incidents: DataFrame, label: Column, feature_cols: Sequence[str]
) -> HoldoutSplit:
    """Split incidents into training rows and targets, which are ``held_out`` or unlabelled."""
    is_late_in_month = coalesce(col("day") >= FIRST_HELD_OUT_DAY, lit(False))
    held_out = (label.isNotNull() & is_late_in_month).alias("held_out")
    df = incidents.select("src_row_id", label.alias("label"), held_out, *feature_cols)
    df = materialize(df, "examples")
    is_target = col("held_out") | col("label").isNull()
    return HoldoutSplit(training=df.filter(~is_target), targets=df.filter(is_target))


def accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute the accuracy of ``prediction`` and ``baseline`` on the held-out rows."""

    def match_rate(prediction_col):
        return avg(equal_null(prediction_col, "label").cast("int"))

    return scored_df.filter("held_out").agg(
        count("*").alias("n_held_out"),
        match_rate("prediction").alias("accuracy"),
        match_rate("baseline").alias("baseline_accuracy"),
    )


def predictions(scored_df: DataFrame, output_col: str) -> DataFrame:
    """Select the user-facing ``src_row_id``, ``held_out`` and prediction (as ``output_col``)."""
    return scored_df.select(
        "src_row_id", "held_out", col("prediction").alias(output_col)
    )
