"""ML jobs that assist analysts. Each job saves its model and its metrics against a baseline."""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.models import (
    attack_types,
    attribution,
    deaths,
    forecast,
    locations,
    names,
)
from tallystar.models.holdout import ModelResult
from tallystar.queries.inputs import load_incidents, open_warehouse, load_star
from tallystar.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def attribute_unknown_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the group behind each unattributed incident from its location, date and methods."""
    incidents = load_incidents(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    return _train_model(
        attribution.attribute_groups, incidents, warehouse, "group_attribution"
    )


def impute_missing_deaths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute null death counts, which sum aggregations would otherwise silently skip."""
    incidents = load_incidents(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    return _train_model(deaths.impute_deaths, incidents, warehouse, "death_imputation")


def infer_missing_attack_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the attack type of unlabelled incidents from their summary text."""
    incidents = load_incidents(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    return _train_model(
        attack_types.infer_attack_types, incidents, warehouse, "attack_type_inference"
    )


def cluster_incident_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group incident locations into 40 clusters and write the centroids to the warehouse."""
    centroids = locations.location_centres(load_incidents(spark, data_dir))
    return open_warehouse(spark, output_dir).replace("location_centres", centroids)


def forecast_region_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast monthly incidents per region for the calendar's final year, alongside actuals."""
    result = forecast.forecast_regions(load_incidents(spark, data_dir))
    _record_model_quality(
        result.quality, open_warehouse(spark, output_dir), "region_forecast"
    )
    return result.predictions


def resolve_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map formatting and spelling variants of group and city names to their canonical names."""
    columns = ("group_name", "city", "state", "country_id", "latitude", "longitude")
    return names.name_variants(load_star(spark, data_dir, *columns).incidents)


def rank_merged_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and rank the known groups after merging their name variants."""
    star = load_star(
        spark, data_dir, "group_name", "country_id", "n_kills", "latitude", "longitude"
    )
    return names.merged_group_ranks(star.incidents)


def _train_model(
    train_fn: Callable[[DataFrame, str], ModelResult],
    incidents: DataFrame,
    warehouse: Warehouse,
    model_name: str,
) -> DataFrame:
    """Train a model at a unique path. The ``<model_name>_quality`` table points to the latest."""
    model_path = posixpath.join(
        warehouse.root, "models", f"{model_name}-{uuid.uuid4().hex}"
    )
    result = train_fn(incidents, model_path)
    _record_model_quality(
        result.quality.withColumn("model_path", lit(model_path)), warehouse, model_name
    )
    return result.predictions


def _record_model_quality(
    metrics: DataFrame, warehouse: Warehouse, model_name: str
) -> None:
    saved_metrics = warehouse.replace(f"{model_name}_quality", metrics)
    _LOG.info("Quality of %s: %s", model_name, saved_metrics.first().asDict())
