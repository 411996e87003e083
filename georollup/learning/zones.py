"""Zones of similar hotel prices: small in cities, large in rural areas.

The map is a quadtree of latitude and longitude cells. A cell is split if prices differ
significantly between its quadrants, or if that holds for any descendant. The leaf cells are the
zones, so they are contiguous and cover the globe without overlap. The test statistics for all
levels come from a single aggregation of the hotels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    format_string,
    get,
    greatest,
    lit,
    log,
    radians,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from georollup.functions import geo
from georollup.learning.predictions import HOLDOUT_MODULUS
from georollup.learning.price_model import shrunk_mean, with_log_price
from georollup.operators.circles import compute_radius_medians
from georollup.operators.pricing import FILL_RADIUS_KM
from georollup.operators.skew import bloom_semi_join, salted_join
from georollup.plans.inputs import read_coordinates, read_hotels
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source

#: Maximum tree depth, where cells are about 600 m high. Level 0 is the root, 360 degrees wide.
FINEST_LEVEL = 16
#: F-statistic (between-quadrant over within-quadrant variance) a cell must exceed to be split.
MIN_VARIANCE_RATIO = 6.0

_CELL_KEYS = ["level", "cell_row", "cell_column"]
_WORLD_DEGREES = 360.0
#: This level has 4^8 cells, each containing 4^8 finest-level cells.
_MIDDLE_LEVEL = 8
#: Levels whose cells, from 2,500 km down to 600 m, define a hotel price's peer groups.
_PEER_LEVELS = (4, 8, 12, 14, FINEST_LEVEL)


def learn_price_zones(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_hotels: int = 12,
) -> DataFrame:
    """Learn price zones from the hotels and assign each place its zone and zone price.

    A hotel without valid coordinates falls back to its place's. A place without them has no zone.
    The model is written to the ``price_zones`` table; :func:`assign_zones` applies it to any point.
    The error on a 20% holdout of the hotels is appended to the ``model_errors`` table, along with
    that of a baseline: the median price within a 10 km radius.
    """
    places = materialize(
        read_coordinates(spark, source)
        .filter(col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.min(geo.valid_point()).alias("point"))
    )
    hotels = read_hotels(spark, source, "hotel_id", "latitude", "longitude")
    hotels = materialize(
        salted_join(hotels, places, "place_id")
        .filter(col("nightly_price") > 0)
        .select(
            "hotel_id",
            "nightly_price",
            coalesce(geo.valid_point(), "point").alias("point"),
        )
        .filter(col("point").isNotNull())
    )
    sink = Output(spark, output)
    sink.table("model_errors").append(compute_holdout_errors(hotels, min_hotels))
    model = sink.publish("price_zones", fit_zones(hotels, min_hotels))
    return assign_zones(places, "place_id", model)


def compute_holdout_errors(hotels: DataFrame, min_hotels: int) -> DataFrame:
    """Compute the mean absolute log errors of the zone model and the radius-median baseline.

    Only holdout hotels with a prediction from both are scored.
    """
    is_holdout = (col("hotel_id") % HOLDOUT_MODULUS).eqNullSafe(0)
    train = hotels.filter(~is_holdout)
    cheapest = F.min(struct("nightly_price", "point"))
    test = hotels.filter(is_holdout).groupBy("hotel_id").agg(cheapest.alias("row"))
    test = materialize(test.select("hotel_id", "row.*"))
    zones = assign_zones(test, "hotel_id", materialize(fit_zones(train, min_hotels)))
    prices = train.select("point", col("nightly_price").alias("price"))
    radius_medians = compute_radius_medians(test, prices, ["hotel_id"], FILL_RADIUS_KM)
    errors = [
        avg(F.abs(log(col(prediction_col) / col("nightly_price")))).alias(name)
        for name, prediction_col in (
            ("error", "zone_price"),
            ("circle_error", "median"),
        )
    ]
    predictions = test.join(zones, "hotel_id").join(radius_medians, "hotel_id")
    return predictions.agg(F.count("*").alias("test_count"), *errors)


def fit_zones(hotels: DataFrame, min_hotels: int) -> DataFrame:
    """Fit the quadtree and return its non-empty cells with their sums and a ``divided`` flag.

    Each hotel must have a ``point`` and a positive ``nightly_price``. A cell with fewer than
    ``min_hotels`` hotels is never split.
    """
    log_price = col("log_price")
    count = col("hotel_count")
    total = col("log_total")
    sums = [
        F.sum(name).alias(name) for name in ("hotel_count", "log_total", "log_squares")
    ]
    _, row, column = _finest_cell()
    peer_keys = [
        _coarsen_index(row, FINEST_LEVEL - level) * 2**level
        + _coarsen_index(column, FINEST_LEVEL - level)
        for level in _PEER_LEVELS
    ]
    finest_cells = (
        with_log_price(hotels, "nightly_price", peer_keys)
        .select(
            *_finest_cell(),
            lit(1).alias("hotel_count"),
            log_price.alias("log_total"),
            (log_price * log_price).alias("log_squares"),
        )
        .groupBy(*_CELL_KEYS)
        .agg(*sums)
    )
    # Aggregate each mid-level subtree within one partition, so only mid-level cells roll up further.
    partition_key = xxhash64(*_ancestor_cell(FINEST_LEVEL - _MIDDLE_LEVEL).values())
    partitioned = finest_cells.withColumn("part", partition_key).repartition("part")
    fine_cells = _explode_ancestor_cells(partitioned, _MIDDLE_LEVEL)
    fine_cells = materialize(
        fine_cells.groupBy("part", *_CELL_KEYS).agg(*sums).drop("part")
    )
    coarse_cells = _explode_ancestor_cells(
        fine_cells.filter(col("level") == _MIDDLE_LEVEL)
    )
    coarse_cells = materialize(coarse_cells.groupBy(*_CELL_KEYS).agg(*sums))
    cells = fine_cells.filter(col("level") > _MIDDLE_LEVEL).unionByName(coarse_cells)

    # One-way ANOVA over each cell's quadrants.
    ss_explained = F.sum(total * total / count)
    num_quadrants = F.count("*")
    ss_between = ss_explained - F.sum(total) ** 2 / F.sum(count)
    ss_within = greatest(F.sum("log_squares") - ss_explained, 1e-9 * F.sum(count))
    is_significant = ss_between * (
        F.sum(count) - num_quadrants
    ) > MIN_VARIANCE_RATIO * ss_within * (num_quadrants - 1)
    by_parent = (
        cells.filter(col("level") > 0)
        .withColumns(_ancestor_cell(1))
        .groupBy(*_CELL_KEYS)
    )
    split_flags = by_parent.agg(
        ((F.sum(count) >= min_hotels) & (num_quadrants > 1) & is_significant).alias(
            "divided"
        )
    )
    split_cells = materialize(
        _explode_ancestor_cells(split_flags.filter("divided")).distinct()
    )

    parents = split_cells.select(struct(*_CELL_KEYS).alias("parent"))
    parent_key = struct(
        *[column.alias(name) for name, column in _ancestor_cell(1).items()]
    )
    return (
        cells.join(parents, parent_key == col("parent"), "left_semi")
        .unionByName(cells.filter(col("level") == 0))
        .join(split_cells, _CELL_KEYS, "left")
        .fillna({"divided": False})
        .drop("log_squares")
    )


def assign_zones(df: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Return the zone id, height, hotel count and price for each row's nullable ``point``.

    The price is a geometric mean, shrunk toward the ancestor cells when the zone has few hotels.
    """
    df = df.withColumn(
        "finest", when(col("point").isNotNull(), struct(*_finest_cell()))
    )
    # Look up coarse levels per mid-level cell and fine levels per finest cell. This bounds join
    # skew: no model cell matches more than 4^8 rows, and at most 4^8 rows are broadcast.
    ancestor = _ancestor_cell(FINEST_LEVEL - _MIDDLE_LEVEL)
    middle_cell = struct(
        *[index.alias(name) for name, index in ancestor.items()]
    ).alias("middle")
    cells = df.select("finest").dropna().distinct().select("finest", "finest.*")
    cells = materialize(cells.select("finest", middle_cell))
    coarse_paths = _lookup_cell_path(
        cells.select("middle").distinct(), "middle", 0, model
    )
    fine_paths = _lookup_cell_path(cells, "finest", _MIDDLE_LEVEL + 1, model)
    paths = fine_paths.join(
        broadcast(coarse_paths.withColumnRenamed("steps", "wide")), "middle"
    ).select("finest", concat("wide", "steps").alias("descent"))
    root = get("descent", 0)
    deepest = try_element_at("descent", lit(-1))
    log_price = aggregate(
        "descent",
        root["log_total"] / root["hotel_count"],
        lambda prior, node: shrunk_mean(node["log_total"], node["hotel_count"], prior),
    )
    # If the deepest match is split, the point lies in an empty quadrant, which is still a zone.
    level = deepest["level"] + deepest["divided"].cast("int")
    _, row, column = _finest_cell()
    id_parts = [
        level,
        _coarsen_index(row, FINEST_LEVEL - level),
        _coarsen_index(column, FINEST_LEVEL - level),
    ]
    return salted_join(df, paths, "finest").select(
        key,
        when(level.isNotNull(), format_string("%d/%d/%d", *id_parts)).alias("zone_id"),
        (geo.EARTH_RADIUS_KM * radians(_WORLD_DEGREES / 2**level)).alias(
            "zone_height_km"
        ),
        when(~deepest["divided"], deepest["hotel_count"])
        .otherwise(0)
        .alias("hotel_count"),
        exp(log_price).alias("zone_price"),
    )


def _lookup_cell_path(
    cells: DataFrame, cell_col: str, top_level: int, model: DataFrame
) -> DataFrame:
    """Add ``steps``, the path of model cells from ``top_level`` to ``cell_col``, one per level."""
    node = struct("level", "divided", "hotel_count", "log_total")
    path = sort_array(collect_list(when(col("divided").isNotNull(), node)))
    ancestors = _explode_ancestor_cells(cells.select("*", f"{cell_col}.*"), top_level)
    # Most fine cells are not in the model, so prefilter them. Keep the top-level cell so that
    # every row gets an array.
    return (
        bloom_semi_join(ancestors.filter(col("level") > top_level), model, _CELL_KEYS)
        .union(ancestors.filter(col("level") == top_level))
        .join(model, _CELL_KEYS, "left")
        .groupBy(*cells.columns)
        .agg(path.alias("steps"))
    )


def _finest_cell() -> list[Column]:
    grid_size = 2**FINEST_LEVEL

    def to_grid_index(degrees: Column) -> Column:
        return floor((degrees / _WORLD_DEGREES + 0.5) * grid_size) % grid_size

    return [
        lit(FINEST_LEVEL).alias("level"),
        to_grid_index(col("point.latitude")).alias("cell_row"),
        to_grid_index(col("point.longitude")).alias("cell_column"),
    ]


def _coarsen_index(index: Column, levels: Column | int) -> Column:
    return floor(index / 2**levels)


def _ancestor_cell(levels: Column | int) -> dict[str, Column]:
    return {
        "level": col("level") - levels,
        "cell_row": _coarsen_index(col("cell_row"), levels),
        "cell_column": _coarsen_index(col("cell_column"), levels),
    }


def _explode_ancestor_cells(cells: DataFrame, top_level: int = 0) -> DataFrame:
    """Explode each row into one row for its own cell and one per ancestor up to ``top_level``."""
    exploded = cells.withColumn(
        "_up", explode(sequence(lit(0), col("level") - top_level))
    )
    return exploded.withColumns(_ancestor_cell(col("_up"))).drop("_up")
