"""Geospatial jobs based on place and hotel coordinates rather than hierarchy assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    sqrt,
    when,
)

from georollup.functions import geo
from georollup.functions.prices import nullify_placeholder
from georollup.operators.circles import compute_radius_medians
from georollup.operators.components import cluster_by_distance
from georollup.operators.hierarchy import (
    build_ancestor_closure,
    explode_chains,
    build_place_chains,
    expand_to_ancestors,
)
from georollup.operators.nearest import knn_join
from georollup.operators.pricing import (
    FILL_RADIUS_KM,
    PRICE_COLUMN,
    get_place_points,
    with_points,
)
from georollup.operators.quantiles import compute_exact_quantiles
from georollup.operators.skew import SkewedKeys, estimate_num_partitions
from georollup.plans.inputs import read_coordinates, read_places, read_pricing
from georollup.scratch import materialize
from georollup.sources.tables import Source, read_table

# If the mean of the unit vectors has a smaller norm, they cancel out and the centroid is undefined.
_MIN_MEAN_VECTOR_NORM = 1e-6


def locate_places_from_descendants(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate missing or invalid coordinates as the centroid of the place's descendants.

    Points are averaged as Cartesian vectors to handle the antimeridian and the poles.
    """
    places = read_places(spark, source)
    cartesian = dict(zip("xyz", geo.to_cartesian_km(col("point"))))
    located = places.filter(
        col("place_id").isNotNull() & geo.coordinate_issue().isNull()
    )
    num_partitions = estimate_num_partitions(spark, places.count())
    unlocated = _unlocated_ancestors(places, located, num_partitions)
    closure = materialize(build_ancestor_closure(places, among=unlocated))
    descendant_ids = (
        closure.select("place_id").repartition(num_partitions, "place_id").hint("merge")
    )
    place_sums = materialize(
        get_place_points(
            located.repartition(num_partitions, "place_id").join(
                descendant_ids, "place_id", "left_semi"
            )
        )
        .groupBy("place_id")
        .agg(
            count("*").alias("points"),
            *[F.sum(cartesian[axis]).alias(axis) for axis in cartesian],
        )
    )
    vector_sum = [F.sum(axis) for axis in cartesian]
    point_count = F.sum("points")
    min_norm = _MIN_MEAN_VECTOR_NORM * geo.EARTH_RADIUS_KM * point_count
    centroid = when(
        sqrt(geo.squared_length(vector_sum)) >= min_norm,
        geo.cartesian_to_point(*vector_sum),
    )
    return (
        expand_to_ancestors(place_sums, closure, keep_empty=True)
        .groupBy("place_id")
        .agg(coalesce(point_count, lit(0)).alias("point_count"), centroid.alias("mean"))
        .select("place_id", "point_count", "mean.latitude", "mean.longitude")
    )


def _unlocated_ancestors(
    places: DataFrame, located: DataFrame, num_partitions: int
) -> SkewedKeys:
    """Return ancestors without valid coordinates, sized by the number of chains containing them."""
    ancestor_key = "parent_place_id"
    sizes = explode_chains(places).groupBy(ancestor_key).agg(count("*").alias("size"))
    located_ids = located.select(col("place_id").alias(ancestor_key))
    # Repartition explicitly: IDs compress so well that partitions sized by bytes would hold millions.
    sizes, located_ids = (
        df.repartition(num_partitions, ancestor_key) for df in (sizes, located_ids)
    )
    return SkewedKeys(
        sizes.join(located_ids.hint("merge"), ancestor_key, "left_anti"), [ancestor_key]
    )


def hotel_circle_median(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Compute the exact median hotel price within the radius of each place, ignoring the hierarchy."""
    points = materialize(get_place_points(read_coordinates(spark, source)))
    hotels = (
        read_table(spark, source, "hotels", "nightly_price", "latitude", "longitude")
        .dropna()
        .select(geo.point(), col("nightly_price").alias("price"))
    )
    medians = compute_radius_medians(
        points, hotels, ["place_id"], radius_km, once_per_row=True
    )
    return (
        points.select("place_id")
        .distinct()
        .join(medians, "place_id", "left")
        .select(
            "place_id",
            coalesce("priced_count", lit(0)).alias("hotel_count"),
            nullify_placeholder("median").alias("median_price"),
        )
    )


def attach_orphan_hotels(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Match hotels whose place is missing or invalid to the nearest valid place within the radius."""
    places = read_places(spark, source)
    valid_ids = materialize(build_place_chains(places).select("place_id").distinct())
    orphans = materialize(
        read_table(
            spark, source, "hotels", "hotel_id", "place_id", "latitude", "longitude"
        )
        .join(valid_ids, "place_id", "left_anti")
        .select(
            "hotel_id",
            "place_id",
            when(geo.has_coordinates(), geo.point()).alias("point"),
        )
    )
    candidates = with_points(valid_ids, places).withColumnRenamed(
        "place_id", "new_place_id"
    )
    query_points = orphans.select("point").filter(col("point").isNotNull()).distinct()
    nearest = materialize(
        knn_join(query_points, candidates, ["point"], "new_place_id", max_km=radius_km)
    )
    return orphans.join(nearest, "point", "left").select(
        "hotel_id", "place_id", "new_place_id", "distance_km"
    )


def price_map_cells(
    spark: SparkSession,
    source: Source,
    *,
    cell_degrees: Sequence[float] = (8.0, 1.0, 0.125),
) -> DataFrame:
    """Compute the place count, price coverage and median price per grid cell and zoom level."""
    pricing = read_pricing(spark, source)
    cell_keys = ["zoom", "cell_row", "cell_column"]
    cell_sizes = lit([float(degrees) for degrees in cell_degrees])
    members = (
        with_points(
            materialize(pricing.prices), pricing.places.filter(~geo.is_out_of_range())
        )
        .select("*", posexplode(cell_sizes).alias("zoom", "size"))
        .select(
            "zoom",
            floor(col("point.latitude") / col("size")).cast("int").alias("cell_row"),
            floor(col("point.longitude") / col("size"))
            .cast("int")
            .alias("cell_column"),
            "place_id",
            col(PRICE_COLUMN).alias("price"),
        )
        .distinct()
    )
    cells = compute_exact_quantiles(members, cell_keys, {"median_price": 0.5})
    return cells.withColumnRenamed("row_count", "place_count")


def price_markets(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Cluster priced places into markets and compute each market's median price.

    A market is a connected component of places linked within ``radius_km``, identified by its
    smallest place ID. A place without coordinates forms its own market.
    """
    pricing = read_pricing(spark, source)
    clusters = materialize(cluster_by_distance(pricing.donors, "place_id", radius_km))
    market_ids = materialize(
        clusters.groupBy("cluster").agg(F.min("place_id").alias("market_id"))
    )
    members = materialize(
        pricing.subtree.filter(col(PRICE_COLUMN).isNotNull())
        .join(clusters.join(market_ids, "cluster"), "place_id", "left")
        .select(
            "place_id",
            coalesce("market_id", "place_id").alias("market_id"),
            col(PRICE_COLUMN).alias("price"),
        )
    )
    markets = materialize(
        compute_exact_quantiles(members, ["market_id"], {"market_price": 0.5})
    )
    return members.join(markets, "market_id").select(
        "place_id", "market_id", col("row_count").alias("market_size"), "market_price"
    )
