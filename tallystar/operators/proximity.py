"""Exact single-linkage clustering of points that are close in space and time."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    struct,
)

from tallystar.operators.graph import connected_components
from tallystar.operators.joins import hot_keys, lookup, union_all
from tallystar.sources.scratch import materialize, stores_only_result

_AXES = ("x", "y", "z")

# Width, in radii, of the tiles used as the spatial join key for finding adjacent cells.
_TILE_SIZE_IN_RADII = 8

# Each zoom level splits every cell edge into four. After _MAX_ZOOMS levels, a cell is as small as
# the floating-point error of the coordinates, so points are grouped by exact position instead.
_ZOOM_FACTOR = 4
_MAX_ZOOMS = 20


@stores_only_result
def cluster_nearby(
    points_df: DataFrame, id_col: str, keys: Sequence[str], radius: float, max_days: int
) -> DataFrame:
    """Cluster points that are connected directly or transitively through their neighbours.

    ``points_df`` must have a unique ``id_col``, ``keys``, an integer ``day`` and coordinates ``x``,
    ``y``, ``z``, all non-null. Two points are neighbours if they have equal ``keys`` and are at
    most ``max_days`` and ``radius`` apart. Returns ``id_col``, ``cluster_id`` (the lowest id in the
    cluster) and ``cluster_size`` for every point that has a neighbour.

    Points are bucketed into cubic grid cells whose diagonal equals the radius, so all points in the
    same cell and day are neighbours and need no pairwise comparison. Cells are then compared by
    bounding box, and the grid geometry bounds the number of candidates per cell. Cells are
    subdivided only when the bounding box comparison is inconclusive.
    """
    cell_size = radius / math.sqrt(3)
    points_df = materialize(
        points_df.withColumn("cell", _grid_cell(cell_size, 0)), "points"
    )
    cell_keys = [*keys, "day", "cell"]
    cells_df = points_df.groupBy(*cell_keys).agg(
        F.min(id_col).alias("node"), count("*").alias("n_points"), _bounding_box(id_col)
    )
    cells_df = materialize(cells_df, "cells")

    adjacent_df = _find_adjacent_cells(cells_df, keys, radius, cell_size, max_days)
    pairs_df = materialize(_prune_cell_pairs(adjacent_df, radius), "pairs")
    paired_nodes_df = pairs_df.select(explode(array("a", "b")).alias("node"))
    multi_point_df = cells_df.filter(col("n_points") > 1)
    candidates_df = cells_df.drop("box").join(
        paired_nodes_df.union(multi_point_df.select("node")), "node", "left_semi"
    )
    candidates_df = materialize(candidates_df, "cells")
    get_hot_cells = functools.partial(hot_keys, multi_point_df, cell_keys, "n_points")
    members_df = materialize(
        lookup(points_df, candidates_df, cell_keys, "inner", hot=get_hot_cells),
        "members",
    )

    components_df = connected_components(
        _find_linked_cells(pairs_df, members_df, id_col, radius, cell_size)
    )
    cell_components_df = candidates_df.join(components_df, "node", "left").select(
        "node", "n_points", coalesce("component", "node").alias("component")
    )
    cell_components_df = materialize(cell_components_df, "components")
    clusters_df = (
        cell_components_df.groupBy("component")
        .agg(F.min("node").alias("cluster_id"), F.sum("n_points").alias("cluster_size"))
        .filter(col("cluster_size") > 1)
    )
    point_components_df = lookup(
        members_df.select(id_col, "node"), cell_components_df, ["node"], "inner"
    )
    clustered_df = lookup(point_components_df, clusters_df, ["component"], "inner")
    return clustered_df.select(id_col, "cluster_id", "cluster_size")


def _grid_cell(cell_size: float, zoom_level: int) -> Column:
    """Return a point's grid cell at ``zoom_level``.

    Scaling by a power of two is exact in floating point, so cells nest across zoom levels.
    """
    if zoom_level > _MAX_ZOOMS:
        return struct(*_AXES)
    return struct(
        *(
            floor(col(axis) / cell_size * _ZOOM_FACTOR**zoom_level).alias(axis)
            for axis in _AXES
        )
    )


def _bounding_box(id_col: str) -> Column:
    """Aggregate points into a bounding box, with the lowest-id point as a representative."""
    return struct(
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        *(min_by(axis, id_col).alias(axis) for axis in _AXES),
    ).alias("box")


def _find_adjacent_cells(
    cells_df: DataFrame,
    keys: Sequence[str],
    radius: float,
    cell_size: float,
    max_days: int,
) -> DataFrame:
    """Return candidate cell pairs using a self-join on keys, day and tile.

    One side indexes each cell by the tile of its minimum corner. The other side is exploded to the
    few tiles and days within range.
    """
    tile_size = radius * _TILE_SIZE_IN_RADII
    indexed_df = cells_df.select(
        *keys,
        "day",
        *(floor(col(f"box.min_{axis}") / tile_size).alias(axis) for axis in _AXES),
        col("node").alias("b"),
        col("box").alias("box_b"),
    )
    probe_df = cells_df.select(
        *keys, "day", col("node").alias("a"), col("box").alias("box_a")
    ).withColumn("days_ahead", explode(sequence(lit(0), lit(max_days))))
    for axis in _AXES:
        first_tile = floor((col(f"box_a.min_{axis}") - radius - cell_size) / tile_size)
        last_tile = floor((col(f"box_a.max_{axis}") + radius) / tile_size)
        probe_df = probe_df.withColumn(axis, explode(sequence(first_tile, last_tile)))
    return (
        probe_df.withColumn("day", col("day") + col("days_ahead"))
        .join(indexed_df, [*keys, "day", *_AXES])
        .filter((col("days_ahead") > 0) | (col("a") < col("b")))
        .selectExpr("a", "b", "a AS part_a", "b AS part_b", "box_a", "box_b")
    )


def _prune_cell_pairs(pairs_df: DataFrame, radius: float) -> DataFrame:
    """Drop pairs whose bounding boxes are more than ``radius`` apart.

    The remaining pairs are flagged as ``linked`` if their representative points are within range.
    """
    box_distance_sql = "pow(greatest(box_a.min_{0} - box_b.max_{0}, box_b.min_{0} - box_a.max_{0}, 0D), 2)"
    point_distance_sql = "pow(box_a.{0} - box_b.{0}, 2)"
    return (
        pairs_df.filter(_sum_over_axes(box_distance_sql) <= radius**2)
        .withColumn("linked", _sum_over_axes(point_distance_sql) <= radius**2)
        .drop("box_a", "box_b")
    )


def _find_linked_cells(
    pairs_df: DataFrame,
    members_df: DataFrame,
    id_col: str,
    radius: float,
    cell_size: float,
) -> DataFrame:
    """Return the cell pairs that contain at least one pair of neighbouring points.

    A ``part`` is a cell or sub-cell, identified by its lowest point id. Each unresolved pair of
    parts is replaced by the pairs of their sub-cells until one is linked or all are pruned. The
    loop terminates because pairs of single points are always resolved.
    """
    linked_dfs = []
    points_df = members_df.select(id_col, *_AXES, col("node").alias("part"))
    for zoom_level in itertools.count(1):
        linked_dfs.append(pairs_df.filter("linked").select("a", "b"))
        unresolved_df = pairs_df.drop("linked").join(
            linked_dfs[-1], ["a", "b"], "left_anti"
        )
        unresolved_df = materialize(unresolved_df, "pairs")
        if unresolved_df.isEmpty():
            break
        unresolved_parts_df = unresolved_df.select(
            explode(array("part_a", "part_b")).alias("part")
        )
        points_df = lookup(
            points_df, unresolved_parts_df.distinct(), ["part"], "left_semi"
        )
        points_df = materialize(
            points_df.withColumn("cell", _grid_cell(cell_size, zoom_level)), "points"
        )
        subcells_df = points_df.groupBy("part", "cell").agg(
            F.min(id_col).alias("child"), _bounding_box(id_col)
        )

        for side in ("a", "b"):
            children_df = subcells_df.selectExpr(
                f"part AS part_{side}", "child", f"box AS box_{side}"
            )
            unresolved_df = unresolved_df.join(children_df, f"part_{side}")
            unresolved_df = unresolved_df.withColumn(f"part_{side}", col("child")).drop(
                "child"
            )
        pairs_df = materialize(_prune_cell_pairs(unresolved_df, radius), "pairs")
        points_df = lookup(
            points_df, subcells_df.drop("box"), ["part", "cell"], "inner"
        )
        points_df = points_df.select(id_col, *_AXES, col("child").alias("part"))
    return union_all(linked_dfs)


def _sum_over_axes(template: str) -> Column:
    return expr(" + ".join(template.format(axis) for axis in _AXES))
