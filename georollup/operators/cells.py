"""Weighted point counts within a radius of many centres, without testing every pair.

Each dense grid cube is subdivided into cells. Cells fully inside a circle contribute pre-aggregated
weights and cells fully outside are pruned, so only boundary cells need point-by-point distance
checks. For n points around a centre, this takes O(n^(2/3)) checks.

Nearby centres have almost the same boundary cells, so they can be grouped into tiles to share them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

from georollup.functions import geo
from georollup.operators.skew import SkewedKeys, block_join, bloom_semi_join
from georollup.operators.spatial import (
    CUBE_COLUMN,
    TOLERANCE_KM,
    RadiusGrid,
    axis_columns,
)
from georollup.scratch import materialize
from georollup.session import BLOCK_ROWS, GROUP_ROWS

TILE = "_tile"
#: Maximum number of blocks of centres per tile.
BLOCKS_PER_TILE = 4

#: Cells per cube edge, as a multiple of cbrt(point count). Balances interior and boundary cost.
_CELLS_PER_ROOT = 0.7
#: Maximum number of times a cube's side is halved when tiling.
_TILE_LEVELS = 9
_PRICE_BANDS = 16
_POINT_COLUMNS = ("latitude", "longitude", "_item")


def compute_weights_in_range(
    centres: DataFrame,
    points: DataFrame,
    grid: RadiusGrid,
    on: Sequence[str],
    by: str,
    *,
    single_centre: Column,
    single_point: Column,
) -> DataFrame:
    """Return partial weights that sum to the total weight of the points in each centre's range.

    Each row has the centre's columns, ``by`` and ``weight``. ``on`` lists additional equi-join
    keys. Pairs for which ``single_centre`` or ``single_point`` is false are never pre-aggregated:
    each gets its own row, which also includes the point's remaining columns.
    """
    cube_keys = [CUBE_COLUMN, *on]
    points = points.withColumnRenamed("point", "other")
    replicated = materialize(grid.spread(centres, "point"))
    in_range = grid.in_range("point", "other")
    indexed = bloom_semi_join(grid.place(points, "other"), replicated, cube_keys)
    sizes = indexed.groupBy(*cube_keys).agg(count("*").alias("size"))
    sizes = sizes.withColumn("_side", grid.side_km / (_CELLS_PER_ROOT * cbrt("size")))
    skewed_cubes = SkewedKeys.among(
        sizes, cube_keys, BLOCK_ROWS.of(points.sparkSession)
    )
    if skewed_cubes is None:
        return block_join(replicated, indexed, cube_keys).filter(in_range)

    dense, sparse = skewed_cubes.split(indexed)
    # All points in a sparse cube share a single cell with a null id.
    cell = struct(
        geo.position_to_cube_id(axis_columns("other"), col("_side")),
        single_point.alias("single"),
    )
    cell_points = dense.unionByName(sparse, allowMissingColumns=True)
    cell_points = materialize(cell_points.withColumn("_cell", cell).drop("_side"))
    cell_bounds = materialize(
        cell_points.groupBy(*cube_keys, "_cell").agg(
            array(*map(F.min, axis_columns("other"))).alias("_low"),
            array(*map(F.max, axis_columns("other"))).alias("_high"),
        )
    )
    cell_weights = cell_points.groupBy(*cube_keys, "_cell", by).agg(
        F.sum("weight").alias("weight")
    )
    cell_weights = materialize(cell_weights.join(cell_bounds, [*cube_keys, "_cell"]))

    min_chord_sq, max_chord_sq = _squared_chords_to_box(
        axis_columns("point"), axis_columns("point")
    )
    is_interior = (
        single_centre & col("_cell.single") & grid.surely_in_range(max_chord_sq)
    )
    interior = block_join(replicated, cell_weights, cube_keys).filter(is_interior)
    boundary = block_join(replicated, cell_bounds, cube_keys).filter(
        grid.maybe_in_range(min_chord_sq) & ~is_interior
    )
    pairs = block_join(
        boundary.drop("_low", "_high"), cell_points, [*cube_keys, "_cell"]
    ).filter(in_range)
    return pairs.unionByName(interior.drop("_low", "_high"), allowMissingColumns=True)


def assign_tiles(
    centres: DataFrame, grid: RadiusGrid, cube: Sequence[str]
) -> DataFrame:
    """Add ``TILE``: the coarsest cube subdivision within the centre and boundary size limits.

    ``centres`` must already be assigned to cubes and have ``_key`` and the cube's ``_candidates``.
    """
    spark = centres.sparkSession
    level = col("_level")
    size = col("size")
    max_centres = BLOCKS_PER_TILE * BLOCK_ROWS.of(spark)
    min_side_km = grid.side_km / 2**_TILE_LEVELS
    grid_coords = {
        f"_spot_{i}": floor(axis / min_side_km)
        for i, axis in enumerate(axis_columns("point"))
    }
    subcube_id = xxhash64(
        level, *[floor(col(name) / 2 ** (_TILE_LEVELS - level)) for name in grid_coords]
    )
    boundary_fits = col("_candidates") <= GROUP_ROWS.of(spark) * 2 ** (level + 1)
    centres = centres.withColumns(grid_coords)
    subcubes = (
        centres.groupBy(*cube, *grid_coords, "_candidates")
        .count()
        .withColumn("_level", explode(sequence(lit(0), lit(_TILE_LEVELS))))
        .withColumn("part", subcube_id)
        .withColumn("size", F.sum("count").over(Window.partitionBy(*cube, "part")))
        .filter(((size <= max_centres) & boundary_fits) | (level == _TILE_LEVELS))
        .groupBy(*cube, *grid_coords)
        .agg(
            min_by("part", level).alias("_part"),
            ceil(F.max(size) / max_centres).alias("_pieces"),
        )
    )
    tile_id = xxhash64("_part", pmod(xxhash64("_key"), col("_pieces")))
    tiled = centres.join(subcubes, [*cube, *grid_coords]).withColumn(TILE, tile_id)
    return tiled.drop(*grid_coords, "_part", "_pieces")


def collect_tile_prices(
    centres: DataFrame,
    prices: DataFrame,
    grid: RadiusGrid,
    cube: Sequence[str],
    max_prices: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the price arrays needed for each tile's medians, and its price count as ``size``.

    Prices inside all of a tile's circles omit their coordinates. Those that cannot be any centre's
    median are reduced to two total weights. Tiles that need more than ``max_prices`` get no arrays.
    """
    tile_keys = [*cube, TILE]
    cell_prices = materialize(_pack_cell_prices(prices, grid, cube))
    tile_bounds = materialize(
        centres.groupBy(*tile_keys).agg(
            array(*map(F.min, axis_columns("point"))).alias("_from"),
            array(*map(F.max, axis_columns("point"))).alias("_to"),
            F.min("_radius").alias("_shortest"),
            F.max("_radius").alias("_longest"),
            F.max(coalesce(array_size("_without"), lit(0))).alias("_left_out"),
        )
    )
    corners = ([col(corner)[i] for i in range(3)] for corner in ("_from", "_to"))
    min_chord, max_chord = map(sqrt, _squared_chords_to_box(*corners))
    angle = least(col("_shortest") / geo.EARTH_RADIUS_KM, lit(math.pi))
    is_interior = ~col("several") & (
        max_chord < 2 * geo.EARTH_RADIUS_KM * sin(angle / 2) - TOLERANCE_KM
    )
    maybe_in_range = min_chord <= col("_longest") + TOLERANCE_KM

    tile_cells = block_join(
        tile_bounds, cell_prices.drop("price", "weight", *_POINT_COLUMNS), cube
    ).filter(maybe_in_range)
    median_bands = _find_median_bands(
        tile_cells.withColumn("_band", when(is_interior, col("_band"))), tile_keys
    )
    tiles = materialize(tile_bounds.join(median_bands, tile_keys))
    eligible_tiles = tiles.filter(col("size") <= max_prices).drop("size")
    is_needed = maybe_in_range & (
        ~is_interior | col("_band").between(col("_first"), col("_last"))
    )
    boundary_columns = [
        when(~is_interior, col(name)).alias(name) for name in _POINT_COLUMNS
    ]
    arrays = block_join(eligible_tiles, cell_prices, cube).filter(is_needed)
    arrays = arrays.select(*tile_keys, "price", "weight", *boundary_columns)
    # In Spark's sort order, no price is below -inf or above NaN.
    sentinels = array(lit(-math.inf), lit(math.nan)).alias("price")
    tail_weights = eligible_tiles.select(
        *tile_keys, sentinels, array("_below", "_above").alias("weight")
    )
    return arrays.unionByName(tail_weights, allowMissingColumns=True), tiles.select(
        *tile_keys, "size"
    )


def _pack_cell_prices(
    prices: DataFrame, grid: RadiusGrid, cube: Sequence[str]
) -> DataFrame:
    """Collect prices into one row of arrays per cell and price band, with their bounding box."""
    probabilities = [band / _PRICE_BANDS for band in range(1, _PRICE_BANDS)]
    band_edges = prices.approxQuantile("price", probabilities, 0.005)
    candidate_count = col("_candidates")
    band = sum(((col("price") > edge).cast("int") for edge in band_edges), lit(0))
    side_km = grid.side_km / (_CELLS_PER_ROOT * cbrt(candidate_count))
    # Salting bounds the array size even if all of a cube's prices fall in one cell and band.
    num_salts = ceil(candidate_count / (4 * GROUP_ROWS.of(prices.sparkSession)))
    columns = ["price", "weight", *_POINT_COLUMNS]
    salt = pmod(xxhash64(*columns), num_salts)
    cell_id = xxhash64(*[floor(axis / side_km) for axis in axis_columns("point")], salt)
    return (
        prices.select("*", "point.*")
        .groupBy(*cube, cell_id.alias("_cell"), band.alias("_band"), "several")
        .agg(
            array(*map(F.min, axis_columns("point"))).alias("_low"),
            array(*map(F.max, axis_columns("point"))).alias("_high"),
            count("*").alias("_rows"),
            F.sum("weight").alias("_sum"),
            *[collect_list(struct(*columns))[name].alias(name) for name in columns],
        )
    )


def _find_median_bands(tile_cells: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Find the bands that can contain each tile's medians, and the weights below and above them.

    Boundary cells have a null band.
    """
    band = col("_band")
    weight = col("_sum")
    side = col("_side")
    running_window = Window.partitionBy(*tile_keys).orderBy(band)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interior_weight = F.sum(when(band.isNotNull(), weight))
    cumulative = interior_weight.over(running_window)
    total = interior_weight.over(full_window)
    tail_limit = (
        total - (F.sum(weight).over(full_window) - total) - col("_left_out")
    ) / 2
    tail_side = (
        when(cumulative < tail_limit, -1)
        .when(total - cumulative + weight < tail_limit, 1)
        .otherwise(0)
    )
    return (
        tile_cells.groupBy(*tile_keys, "_left_out", "_band")
        .agg(F.sum(weight).alias("_sum"), F.sum("_rows").alias("_rows"))
        .withColumn("_side", tail_side)
        .groupBy(*tile_keys)
        .agg(
            F.min(when(side == 0, band)).alias("_first"),
            F.max(when(side == 0, band)).alias("_last"),
            F.sum(when(side < 0, weight).otherwise(0)).alias("_below"),
            F.sum(when(side > 0, weight).otherwise(0)).alias("_above"),
            F.sum(when(side == 0, col("_rows"))).alias("size"),
        )
    )


def _squared_chords_to_box(
    start: Sequence[Column], end: Sequence[Column]
) -> tuple[Column, Column]:
    """Return the min and max squared chord lengths between centre and cell bounding boxes."""
    gaps = [(col("_low")[i] - end[i], start[i] - col("_high")[i]) for i in range(3)]
    return (
        geo.squared_length([greatest(*pair, lit(0.0)) for pair in gaps]),
        geo.squared_length([least(*pair) for pair in gaps]),
    )
