"""Impute missing death counts for incidents.

Counts are long-tailed, so the model is a ridge regression on ln(1 + deaths). Feature hashing needs
no vocabulary and handles unseen codes, and the feature space is small enough to solve the
regression exactly in a single pass over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from tallystar.models import holdout
from tallystar.sources.scratch import materialize

_CODE_COLUMNS = (
    "attack_type_id",
    "target_type_id",
    "weap_type1_id",
    "success",
    "suicide",
    "region_id",
)
INPUT_COLUMNS = (*_CODE_COLUMNS, "n_wounded", "year")

_LOG_INJURIES_SQL = "CASE WHEN n_wounded >= 0 THEN ln(1D + n_wounded) END"
_INJURY_BAND_SQL = f"floor(2 * {_LOG_INJURIES_SQL})"
_CATEGORICAL_FEATURES = {
    **{f"{code}_category": code for code in _CODE_COLUMNS},
    "decade": "floor(year / 10)",
    "injury_band": _INJURY_BAND_SQL,
    "attack_and_success": "attack_type_id, success",
    "injuries_and_success": f"{_INJURY_BAND_SQL}, success",
}
_NUM_HASHED_FEATURES = 512


def fit(training: DataFrame) -> PipelineModel:
    """Fit the model to incidents whose ``label`` is ln(1 + deaths)."""
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, "injuries"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(
        solver="normal", regParam=0.001, standardization=False, weightCol="weight"
    )
    # Pre-aggregate rows with identical features: least squares on count-weighted means is equivalent.
    grouped = _with_features(training).groupBy(*hasher.getInputCols())
    means = grouped.agg(avg("label").alias("label"), count("*").alias("weight"))
    return Pipeline(stages=[hasher, regression]).fit(materialize(means, "mean-deaths"))


def predict(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Add ``prediction``, the expected ln(1 + deaths), clipped at zero."""
    scored = model.transform(_with_features(incidents))
    prediction = greatest("prediction", lit(0.0)).alias("prediction")
    return scored.select(*incidents.columns, prediction)


def impute_deaths(incidents: DataFrame, model_path: str) -> holdout.ModelResult:
    """Fit the model, save it to ``model_path`` and apply it.

    The baseline always predicts the training mean. RMSE is reported on the log scale.
    """
    splits = holdout.split(
        incidents, when(col("n_kills") >= 0, log1p("n_kills")), INPUT_COLUMNS
    )
    mean_label = splits.training.agg(avg("label")).first()[0]
    if mean_label is None:
        scored = splits.targets.withColumn("prediction", lit(None).cast("double"))
    else:
        model = fit(splits.training)
        model.save(model_path)
        scored = materialize(
            predict(model, splits.targets).drop(*INPUT_COLUMNS), "predictions"
        )

    def compute_rmse(prediction):
        return sqrt(avg((prediction - col("label")) ** 2))

    metrics = scored.filter("held_out").agg(
        count("*").alias("n_held_out"),
        compute_rmse(col("prediction")).alias("rmse"),
        compute_rmse(lit(mean_label)).alias("baseline_rmse"),
    )
    estimated_deaths = scored.withColumn("prediction", expm1("prediction"))
    return holdout.ModelResult(
        holdout.predictions(estimated_deaths, "estimated_kills"), metrics
    )


def _with_features(incidents: DataFrame) -> DataFrame:
    # FeatureHasher treats strings as categorical. Casting via a struct gives nulls a category too.
    categories = {
        name: f"cast(struct({fields}) AS string)"
        for name, fields in _CATEGORICAL_FEATURES.items()
    }
    features = {**categories, "injuries": f"coalesce({_LOG_INJURIES_SQL}, 0D)"}
    return incidents.withColumns({name: expr(sql) for name, sql in features.items()})
