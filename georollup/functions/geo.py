"""Geospatial expressions. A point is a struct of ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    floor,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0

#: Minimum cube side length, which keeps grid indexes within 21 bits per axis.
MIN_CUBE_KM = 0.01
_AXIS_SPAN = 1 << 21


def point(name: str = "point") -> Column:
    """Combine ``latitude`` and ``longitude`` into a struct column."""
    return struct("latitude", "longitude").alias(name)


def has_coordinates() -> Column:
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def is_out_of_range() -> Column:
    """Return whether either coordinate is out of range, or null if unknown due to a null value."""
    return (F.abs("latitude") > 90) | (F.abs("longitude") > 180)


def coordinate_issue() -> Column:
    """Return the reason the row's coordinates are invalid, or null if they are valid."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        when(latitude.isNull() & longitude.isNull(), "missing")
        .when(latitude.isNull() | longitude.isNull(), "half_missing")
        .when(F.abs(latitude) > 90, "latitude_range")
        .when(F.abs(longitude) > 180, "longitude_range")
        .when((latitude == 0) & (longitude == 0), "zero_point")
    )


def valid_point() -> Column:
    """Return the row's ``point``, or null if its coordinates are invalid."""
    return when(coordinate_issue().isNull(), point()).alias("point")


def haversine_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    # Floating-point error can push the value just outside [0, 1], making sqrt NaN instead of 0.
    sine, cosine = (
        nanvl(sqrt(square), lit(0.0)) for square in (haversine, 1 - haversine)
    )
    return 2 * EARTH_RADIUS_KM * atan2(sine, cosine)


def to_cartesian_km(location: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y and z, avoiding antimeridian and pole edge cases."""
    latitude = radians(location["latitude"])
    longitude = radians(location["longitude"])
    axis_distance_km = EARTH_RADIUS_KM * cos(latitude)
    return [
        axis_distance_km * cos(longitude),
        axis_distance_km * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]


def cartesian_to_point(x: Column, y: Column, z: Column) -> Column:
    """Project a Cartesian position to a surface point with longitude in (-180, 180]."""
    longitude = degrees(atan2(y, x))
    return struct(
        degrees(atan2(z, hypot(x, y))).alias("latitude"),
        when(longitude <= -180, 180.0).otherwise(longitude).alias("longitude"),
    )


def squared_length(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return x * x + y * y + z * z


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def cube_id(indexes: Sequence[Column]) -> Column:
    """Pack a cube's three grid indexes into a single id."""
    x, y, z = indexes
    return (x * _AXIS_SPAN + y) * _AXIS_SPAN + z


def position_to_cube_id(position: Sequence[Column], side_km: float | Column) -> Column:
    """Return the id of the grid cube of side ``side_km`` that contains ``position``."""
    return cube_id([floor(axis / side_km) for axis in position])


def cube_cluster_id(cube: Column) -> Column:
    """Return the id of the 4 x 4 x 4 block of cubes that contains ``cube``."""
    stride_sum = _AXIS_SPAN**2 + _AXIS_SPAN + 1
    return (cube + _AXIS_SPAN // 2 * stride_sum).bitwiseOR(3 * stride_sum)


def snap_to_grid(location: Column, shift_km: float) -> Column:
    """Snap a point to its grid cube's representative point, moving it at most ``shift_km``."""
    side = 2 * EARTH_RADIUS_KM * math.sin(shift_km / EARTH_RADIUS_KM) / math.sqrt(3)
    return cartesian_to_point(
        *[floor(axis / side) + 0.5 for axis in to_cartesian_km(location)]
    )
