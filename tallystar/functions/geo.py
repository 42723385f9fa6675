"""Geospatial expressions: coordinate validation, grid cells, Cartesian positions and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def grid_cell_columns(cells_per_degree: int) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the indices of the grid cell containing a point."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    ]


def cartesian_coordinates() -> list[Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres.

    Distances in these coordinates need no special cases at the poles or the antimeridian.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    axis_distance = cos(latitude) * EARTH_RADIUS_KM
    return [
        (axis_distance * cos(longitude)).alias("x"),
        (axis_distance * sin(longitude)).alias("y"),
        (sin(latitude) * EARTH_RADIUS_KM).alias("z"),
    ]


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(surface_km / (2 * EARTH_RADIUS_KM))


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the great-circle distance between two points, using the haversine formula."""
    sin_half_dlat = sin((radians(latitude) - radians(other_latitude)) / 2)
    sin_half_dlon = sin((radians(longitude) - radians(other_longitude)) / 2)
    cos_product = cos(radians(latitude)) * cos(radians(other_latitude))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_KM)
