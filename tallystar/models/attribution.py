"""Predict the group most likely responsible for an unattributed incident.

The number of groups grows with the data, which rules out classifiers that store a weight per class
and feature. This model is a lookup table instead. For every combination of feature values seen in
training (a ``circumstance``, such as a country and attack type), it stores the most frequent group
and that prediction's reliability. A new incident is classified by a reliability-weighted vote of
its matching rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, when

from tallystar.functions.incidents import is_known
from tallystar.models import holdout
from tallystar.operators.groups import mode_per_group
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import small_tasks

INPUT_COLUMNS = (
    "country_id",
    "state",
    "city",
    "year",
    "attack_type_id",
    "target_type_id",
    "weap_type1_id",
)

# The empty feature set matches every incident, providing a fallback when all values are unseen.
FEATURE_SETS = (
    (),
    ("country_id",),
    ("country_id", "state"),
    ("country_id", "city"),
    ("country_id", "attack_type_id"),
    ("country_id", "target_type_id"),
    ("country_id", "attack_type_id", "target_type_id"),
    ("country_id", "state", "attack_type_id", "target_type_id"),
    ("country_id", "decade", "attack_type_id", "target_type_id"),
    ("country_id", "decade", "weap_type1_id"),
)

# Pseudo-count added to each rule's incident count to down-weight rules seen only once or twice.
_RELIABILITY_SMOOTHING = 2


def fit_rules(training: DataFrame) -> DataFrame:
    """Return each ``circumstance``'s most frequent ``label`` as ``prediction``, with its ``reliability``."""
    most_frequent_label = F.min(struct((-col("count")).alias("rarity"), "label"))[
        "label"
    ]
    return (
        _explode_feature_sets(training, "label")
        .groupBy("circumstance", "label")
        .count()
        .groupBy("circumstance")
        .agg(
            most_frequent_label.alias("prediction"),
            (F.max("count") / (F.sum("count") + _RELIABILITY_SMOOTHING)).alias(
                "reliability"
            ),
        )
    )


def predict(rules: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return ``src_row_id`` and the group with the highest total vote weight as ``prediction``."""
    votes = lookup(
        _explode_feature_sets(incidents, "src_row_id"), rules, ["circumstance"], "inner"
    )
    # Decimal sums are exact, so the result does not depend on aggregation order.
    votes = votes.withColumn("reliability", col("reliability").cast("decimal(8,7)"))
    return mode_per_group(votes, ["src_row_id"], "prediction", "reliability")


def attribute_groups(incidents: DataFrame, model_path: str) -> holdout.ModelResult:
    """Fit the rules, save them to ``model_path`` and apply them.

    The baseline always predicts the most frequent group in the incident's country.
    """
    with small_tasks(incidents):
        splits = holdout.split(
            incidents, when(is_known("group_name"), col("group_name")), INPUT_COLUMNS
        )
        fit_rules(splits.training).write.parquet(model_path)
        rules = incidents.sparkSession.read.parquet(model_path)

        targets = splits.targets.select("src_row_id", "held_out", "label", "country_id")
        scored = targets.join(predict(rules, splits.targets), "src_row_id", "left")
        scored = materialize(scored, "predictions")

        country_labels = splits.training.selectExpr(
            "country_id", "label AS baseline", "1 AS count"
        )
        baseline = mode_per_group(country_labels, ["country_id"], "baseline", "count")
        baseline = materialize(baseline, "baseline")
    metrics = holdout.accuracy(lookup(scored, baseline, ["country_id"]))
    return holdout.ModelResult(holdout.predictions(scored, "predicted_group"), metrics)


def _explode_feature_sets(incidents: DataFrame, passthrough_column: str) -> DataFrame:
    """Return one row per incident and hashed feature set, treating null as a distinct value."""
    hash_exprs = (
        f"xxhash64({', '.join([str(index), *(f'{c}, {c} IS NULL' for c in columns)])})"
        for index, columns in enumerate(FEATURE_SETS)
    )
    return incidents.withColumn("decade", floor(col("year") / 10)).selectExpr(
        passthrough_column, f"explode(array({', '.join(hash_exprs)})) AS circumstance"
    )
