"""Spatial joins by great-circle distance, implemented as equi-joins on a 3D grid of cubes.

The grid is Cartesian, so the antimeridian and the poles need no special handling. A chord is
never longer than its arc, so all points within a radius lie in the cubes intersected by a ball of
that radius. There are at most eight such cubes, and three or four on average.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from georollup.functions import geo
from georollup.operators.skew import block_join
from georollup.scratch import materialize

CUBE_COLUMN = "_cube"
#: Spatial lookup key for stored points: the id of a fixed-size cube, independent of the radius.
REGION_COLUMN = "region"
REGION_SIDE_KM = 100.0

#: Well above the floating-point error of a position, and well below any measurable distance.
TOLERANCE_KM = 1e-6

# Larger cubes shuffle fewer replicated rows but yield more candidate pairs, which cost far less.
_SIDE_IN_RADII = 4
#: Cube side length for searches that prune candidates within a task instead of testing all pairs.
WIDE_SIDE_IN_RADII = 8


def axis_names(point: str) -> list[str]:
    return [f"_{point}_{axis}" for axis in "xyz"]


def axis_columns(point: str) -> list[Column]:
    """Return the x, y and z columns that :func:`with_position` adds for a point column."""
    return [col(name) for name in axis_names(point)]


def with_position(df: DataFrame, point: str) -> DataFrame:
    """Precompute a point's Cartesian coordinates to avoid per-pair trigonometry in joins."""
    return df.withColumns(dict(zip(axis_names(point), geo.to_cartesian_km(col(point)))))


def has_finite_coordinates(point: str) -> Column:
    """Return whether a point's latitude and longitude are both finite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return (F.abs(f"{point}.latitude") < math.inf) & (
        F.abs(f"{point}.longitude") < math.inf
    )


def squared_chord(point: str, other: str) -> Column:
    return geo.squared_length(
        [a - b for a, b in zip(axis_columns(point), axis_columns(other))]
    )


def explode_nearby_cubes(
    df: DataFrame, point: str, buffer_km: float | Column, side_km: float | Column
) -> DataFrame:
    """Replicate each row for every cube within ``buffer_km`` along each axis.

    Requires the columns added by :func:`with_position`.
    """
    index_cols = ["_cube_x", "_cube_y", "_cube_z"]
    for name, axis in zip(index_cols, axis_columns(point)):
        first = floor((axis - buffer_km) / side_km)
        last = floor((axis + buffer_km) / side_km)
        df = df.withColumn(name, explode(sequence(first, last)))
    return df.withColumn(
        CUBE_COLUMN, geo.cube_id([col(name) for name in index_cols])
    ).drop(*index_cols)


class RadiusGrid:
    """Assigns join keys to two tables so that points within a radius share exactly one cube."""

    def __init__(self, radius_km: float, side_in_radii: float = _SIDE_IN_RADII):
        if not radius_km >= 0:
            raise ValueError(f"the radius must not be negative, got {radius_km}")
        self.radius_km = radius_km
        self._chord_km = geo.arc_to_chord_km(radius_km)
        self._reach_km = self._chord_km + TOLERANCE_KM
        self.side_km = max(side_in_radii * self._reach_km, geo.MIN_CUBE_KM)

    def place(self, df: DataFrame, point: str) -> DataFrame:
        """Key each row by the cube that contains its point."""
        return with_position(df, point).withColumn(
            CUBE_COLUMN, geo.position_to_cube_id(axis_columns(point), self.side_km)
        )

    def spread(self, df: DataFrame, point: str) -> DataFrame:
        """Replicate each row for every cube that may contain a point within the radius."""
        return explode_nearby_cubes(
            with_position(df, point), point, self._reach_km, self.side_km
        )

    def in_range(self, point: str, other: str) -> Column:
        """Return whether a joined pair is within the radius.

        Uses the chord length, falling back to the haversine distance near the boundary.
        """
        chord_sq = squared_chord(point, other)
        exact_check = geo.haversine_km(col(point), col(other)) <= self.radius_km
        return self.maybe_in_range(chord_sq) & (
            self.surely_in_range(chord_sq) | exact_check
        )

    def surely_in_range(self, squared_chord_km: Column) -> Column:
        return squared_chord_km < max(self._chord_km - TOLERANCE_KM, 0.0) ** 2

    def maybe_in_range(self, squared_chord_km: Column) -> Column:
        return squared_chord_km <= self._reach_km**2


def with_region(df: DataFrame) -> DataFrame:
    return df.withColumn(
        REGION_COLUMN,
        geo.position_to_cube_id(geo.to_cartesian_km(col("point")), REGION_SIDE_KM),
    )


def nearby_regions(df: DataFrame, radius_km: float) -> DataFrame:
    """Return the regions that may lie within the radius of each point, without deduplicating."""
    points = with_position(df, "point")
    buffer_km = geo.arc_to_chord_km(radius_km) + TOLERANCE_KM
    cubes = explode_nearby_cubes(points, "point", buffer_km, REGION_SIDE_KM)
    return cubes.select(col(CUBE_COLUMN).alias(REGION_COLUMN))


def pairs_within(
    left: DataFrame, right: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join the rows whose ``point`` columns are at most ``radius_km`` apart.

    ``on`` lists additional equi-join keys; other column names must differ. The result has the
    columns of both sides, with the right point as ``other_point``, and ``distance_km``.
    """
    grid = RadiusGrid(radius_km)
    replicated_right = grid.spread(
        right.withColumnRenamed("point", "other_point"), "other_point"
    )
    return (
        block_join(grid.place(left, "point"), replicated_right, [CUBE_COLUMN, *on])
        .filter(grid.in_range("point", "other_point"))
        .drop(CUBE_COLUMN, *axis_names("point"), *axis_names("other_point"))
        .withColumn("distance_km", geo.haversine_km(col("point"), col("other_point")))
    )


def prefilter_by_radius(
    left: DataFrame, right: DataFrame, radius_km: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the ``left`` rows within ``radius_km`` of any row in ``right``.

    This is cheap because no point pairs are generated. With ``group_cols``, each row is repeated
    for every distinct value of those columns among its candidate matches in ``right``.
    """
    grid = RadiusGrid(radius_km)
    cubes = materialize(
        grid.spread(right, "point").select(CUBE_COLUMN, *group_cols).distinct()
    )
    return (
        grid.place(left, "point")
        .join(cubes, CUBE_COLUMN)
        .select(*left.columns, *group_cols)
    )
