"""Patterns across incidents: campaigns, near-duplicates, hotspots and the group network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    struct,
    unix_date,
)

from tallystar.functions.geo import (
    chord_km,
    grid_cell_columns,
    has_valid_coordinates,
    cartesian_coordinates,
)
from tallystar.functions.incidents import is_known, sum_partial_totals, totals
from tallystar.operators.graph import bipartite_page_rank, connected_components
from tallystar.operators.proximity import cluster_nearby
from tallystar.sources.scratch import materialize


def find_campaigns(incidents: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each known group's incidents into campaigns, split on gaps over ``max_gap_days``.

    Incidents are pre-aggregated, so the window sees only one row per group, date and country.
    """
    group_window = Window.partitionBy("group_name").orderBy("date")
    is_new_campaign = datediff("date", lag("date").over(group_window)) > max_gap_days
    return (
        incidents.filter(is_known("group_name") & col("date").isNotNull())
        .groupBy("group_name", "date", "country_id")
        .agg(*totals())
        .withColumn("ends_a_lull", is_new_campaign)
        .withColumn("campaign", count_if("ends_a_lull").over(group_window))
        .groupBy("group_name", "campaign")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *sum_partial_totals(),
            count_distinct("country_id").alias("n_countries"),
        )
        .drop("campaign")
    )


def find_related_incidents(
    incidents: DataFrame, max_km: float = 5.0, max_days: int = 1
) -> DataFrame:
    """Cluster incidents transitively by time and distance, per country, attack and target type."""
    blocking_keys = ["country_id", "attack_type_id", "target_type_id"]
    points = (
        incidents.filter(has_valid_coordinates())
        .dropna(subset=[*blocking_keys, "date"])
        .select(
            "src_row_id",
            *blocking_keys,
            unix_date("date").alias("day"),
            *cartesian_coordinates(),
        )
    )
    return cluster_nearby(
        points, "src_row_id", blocking_keys, chord_km(max_km), max_days
    )


def find_hotspots(incidents: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Find clusters of adjacent grid cells, each with more incidents than the mean non-empty cell."""
    row_stride = 360 * cells_per_degree + 2
    node_id = col("cell_lat").cast("bigint") * row_stride + col("cell_lon")
    by_country = incidents.filter(has_valid_coordinates()).groupBy(
        *grid_cell_columns(cells_per_degree), "country_id"
    )
    by_country = materialize(
        by_country.agg(*totals()).withColumn("node", node_id), "map-cells"
    )

    cells = by_country.groupBy("node").agg(F.sum("n_incidents").alias("count"))
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds floor(mean).
    mean = cells.selectExpr("sum(count) div greatest(count(*), 1)").scalar()
    dense_cells = materialize(
        cells.filter(col("count") > mean).select("node"), "dense-cells"
    )

    # Offsets to the east and three northern neighbours. Grid rows are padded to avoid wraparound.
    neighbour_offsets = lit([1, row_stride - 1, row_stride, row_stride + 1])
    edges = (
        dense_cells.withColumn("step", explode(neighbour_offsets))
        .selectExpr("node AS a", "node + step AS b")
        .join(dense_cells.toDF("b"), "b", "left_semi")
    )
    components = dense_cells.join(connected_components(edges), "node", "left")
    return (
        by_country.join(components, "node")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct("cell_lat", "cell_lon")).alias("first_cell"),
            count_distinct("node").alias("n_cells"),
            *sum_partial_totals(),
            count_distinct("country_id").alias("n_countries"),
        )
        .select("first_cell.*", "n_cells", "n_incidents", "n_deaths", "n_countries")
    )


def compute_group_centrality(incidents: DataFrame) -> DataFrame:
    """Compute each known group's PageRank in the bipartite graph of groups and attacked cities."""
    place_keys = ["country_id", "city"]
    attributed = incidents.filter(is_known("group_name") & col("city").isNotNull())
    edges = attributed.groupBy("group_name", *place_keys).count()
    scores = bipartite_page_rank(edges, ["group_name"], place_keys, "count")
    return scores.withColumnRenamed("n_neighbours", "n_places")
