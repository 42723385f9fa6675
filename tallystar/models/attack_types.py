"""Predict an incident's attack type from its summary using naive Bayes over all its words.

The model is a table with one row per word and one column per attack type. It is fitted in a
single pass and applied with a join, so the vocabulary size needs no limit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    col,
    element_at,
    explode,
    expr,
    lit,
    regexp_extract_all,
    upper,
)

from tallystar.models import holdout
from tallystar.operators.joins import lookup
from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import small_tasks

# Sentinel word added to every summary; its row in the model stores the class priors.
_PRIOR_WORD = ""

# Per-word pseudo-count, distributed by class prior, which limits the influence of rare words.
_PRIOR_SUMMARIES = 20

# Weights are stored as fixed-point integers (millionths). Integer sums are order-independent, so
# identical summaries get identical predictions.
_SCALE = 1_000_000


def fit_word_weights(training: DataFrame, type_counts: Mapping[int, int]) -> DataFrame:
    """Compute the smoothed log lift of each attack type per ``word``."""
    n_summaries = sum(type_counts.values())

    def compute_weight(type_id):
        prior = f"{type_counts[type_id] / n_summaries!r}D"
        smoothed_count = f"count_if(label = {type_id}) + {_PRIOR_SUMMARIES} * {prior}"
        lift = f"({smoothed_count}) / (count(*) + {_PRIOR_SUMMARIES}) / {prior}"
        return expr(
            f"bigint({_SCALE} * ln(if(word = '{_PRIOR_WORD}', {prior}, {lift})))"
        )

    weight_columns = (
        compute_weight(type_id).alias(str(type_id)) for type_id in sorted(type_counts)
    )
    return _words(training, "label").groupBy("word").agg(*weight_columns)


def predict(word_weights: DataFrame, incidents: DataFrame, *keys: str) -> DataFrame:
    """Return each incident's identifying ``keys`` and its most likely type as ``prediction``."""
    type_columns = word_weights.columns[1:]
    scores = array(*map(F.sum, type_columns))
    best_position = array_position(scores, array_max(scores)).cast("int")
    prediction = element_at(
        lit([int(type_id) for type_id in type_columns]), best_position
    )
    known_words = lookup(_words(incidents, *keys), word_weights, ["word"], "inner")
    return known_words.groupBy(*keys).agg(prediction.alias("prediction"))


def infer_attack_types(incidents: DataFrame, model_path: str) -> holdout.ModelResult:
    """Fit the model, save it to ``model_path`` and apply it to incidents that have a summary.

    The baseline always predicts the majority class.
    """
    with_summary = incidents.filter(col("summary").isNotNull())
    with small_tasks(incidents):
        splits = holdout.split(with_summary, col("attack_type_id"), ["summary"])
        type_counts = dict(splits.training.groupBy("label").count().collect())
        if type_counts:
            fit_word_weights(splits.training, type_counts).write.parquet(model_path)
            word_weights = incidents.sparkSession.read.parquet(model_path)
            scored = predict(
                word_weights, splits.targets, "src_row_id", "held_out", "label"
            )
            scored = materialize(scored, "predictions")
        else:
            scored = splits.targets.withColumn("prediction", lit(None).cast("int"))
    majority_class = max(sorted(type_counts), key=type_counts.get, default=None)
    metrics = holdout.accuracy(scored.withColumn("baseline", lit(majority_class)))
    return holdout.ModelResult(
        holdout.predictions(scored, "predicted_type_id"), metrics
    )


def _words(incidents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each summary into one row per distinct word, ignoring case."""
    words = regexp_extract_all(upper("summary"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    distinct_words = array_union(words, lit([_PRIOR_WORD]))
    return incidents.select(*passthrough_columns, explode(distinct_words).alias("word"))
