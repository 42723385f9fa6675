"""Cluster incident locations into a small set of centres for use as map markers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr

from tallystar.functions.geo import has_valid_coordinates
from tallystar.sources.scratch import materialize


def location_centres(incidents: DataFrame, k: int = 40, seed: int = 1) -> DataFrame:
    """Return up to ``k`` k-means centres with their incident counts and summed squared distances.

    Distances are Euclidean, in degrees. Incidents with identical coordinates are aggregated into
    one weighted point, so the cost of clustering depends only on the number of distinct locations.
    """
    locations = (
        incidents.filter(has_valid_coordinates())
        .groupBy("latitude", "longitude")
        .count()
    )
    locations = materialize(locations, "spots")
    centres = (
        [(0.0, 0.0)]
        if locations.isEmpty()
        else _fit_cluster_centres(locations, k, seed)
    )

    def build_array_sql(template):
        return f"array({', '.join(template.format(*centre) for centre in centres)})"

    distances_sql = build_array_sql(
        "pow(latitude - {0!r}D, 2) + pow(longitude - {1!r}D, 2)"
    )
    return (
        locations.withColumn("distances", expr(distances_sql))
        .withColumn("nearest", array_min("distances"))
        .groupBy(expr("int(array_position(distances, nearest)) - 1 AS cluster_id"))
        .agg(
            F.sum("count").alias("n_incidents"),
            F.sum(col("count") * col("nearest")).alias("squared_distance"),
        )
        .selectExpr(
            "cluster_id",
            f"{build_array_sql('{0!r}D')}[cluster_id] AS latitude",
            f"{build_array_sql('{1!r}D')}[cluster_id] AS longitude",
            "n_incidents",
            "squared_distance",
        )
    )


def _fit_cluster_centres(
    locations: DataFrame, k: int, seed: int
) -> list[tuple[float, float]]:
    points = locations.withColumn(
        "features", array_to_vector(array("latitude", "longitude"))
    )
    model = KMeans(k=k, seed=seed, weightCol="count", tol=0.01).fit(points)
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())
