"""Data quality checks for input that the main job silently drops, duplicates or never validates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from georollup.functions.geo import (
    coordinate_issue,
    has_coordinates,
    haversine_km,
    point,
)
from georollup.functions.names import normalised_name
from georollup.functions.paths import format_path, get_parent_id, try_path_ids
from georollup.operators.hierarchy import (
    build_ancestor_closure,
    extract_parent_edges,
    parse_place_paths,
    build_place_chains,
)
from georollup.operators.pricing import PRICE_COLUMN, get_place_points
from georollup.operators.quantiles import compute_exact_quantiles
from georollup.operators.skew import block_join, salted_join
from georollup.operators.spatial import pairs_within
from georollup.plans.inputs import (
    read_coordinates,
    read_hotels,
    read_paths,
    read_places,
    read_pricing,
)
from georollup.scratch import materialize
from georollup.sources.tables import Source, read_table

#: The primary key that the jobs assume for each table.
ASSUMED_KEYS = {
    "places": "place_id",
    "hotels": "hotel_id",
    "warehouse_prices": "place_id",
}

# The upper quartile of the standard normal distribution, which scales a median absolute
# deviation to a standard deviation.
_NORMAL_QUARTILE = 0.6745


def path_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List malformed navigation paths, with each issue and the number of affected rows."""
    ids, path = col("ids"), col("navigation_path")
    place_position = array_position(ids, col("place_id"))
    fatal_issue = (
        when(col("place_id").isNull(), "null_id")
        .when(ids.isNull(), "bad_segment")
        .when(place_position == 0, "own_id_missing")
    )
    minor_issues = array(
        when(place_position < size(ids), "ids_after_own"),
        when(size(array_distinct(ids)) < size(ids), "repeated_id"),
        when(path != format_path(ids), "irregular_form"),
    )
    issues = when(fatal_issue.isNull(), minor_issues).otherwise(array(fatal_issue))
    return (
        read_paths(spark, source)
        .groupBy("place_id", "navigation_path")
        .agg(count("*").alias("row_count"))
        .withColumn("ids", try_path_ids(path))
        .select(
            "place_id", "navigation_path", explode(issues).alias("issue"), "row_count"
        )
        .filter(col("issue").isNotNull())
    )


def missing_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Find ancestor ids that have no place row, with their descendant and ignored hotel counts."""
    places = read_paths(spark, source)
    descendant_counts = (
        build_ancestor_closure(places)
        .groupBy(col("parent_place_id").alias("place_id"))
        .agg(count("*").alias("descendant_count"))
    )
    hotels = read_table(spark, source, "hotels", "place_id")
    hotel_counts = hotels.groupBy("place_id").agg(
        count("*").alias("ignored_hotel_count")
    )
    missing = descendant_counts.join(
        places.select("place_id").distinct(), "place_id", "left_anti"
    )
    return missing.join(hotel_counts, "place_id", "left").fillna(
        {"ignored_hotel_count": 0}
    )


def parent_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find places with conflicting parents across paths and flag the most frequent parent."""
    edge_counts = materialize(
        extract_parent_edges(build_place_chains(read_paths(spark, source)))
        .groupBy("place_id", "parent_id")
        .agg(count("*").alias("claim_count"))
    )
    preferred_parent = min_by("parent_id", struct(-col("claim_count"), "parent_id"))
    conflicts = (
        edge_counts.groupBy("place_id")
        .agg(count("*").alias("parents"), preferred_parent.alias("favourite"))
        .filter(col("parents") > 1)
    )
    is_preferred = (col("parent_id") == col("favourite")).alias("preferred")
    return edge_counts.join(materialize(conflicts), "place_id").select(
        *edge_counts.columns, is_preferred
    )


def distance_to_parent(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance from each place to its parent.

    A large distance indicates incorrect coordinates or an incorrect parent.
    """
    places = read_places(spark, source)
    edges = build_place_chains(places).select(
        "place_id", get_parent_id("chain").alias("parent_id")
    )
    edges = materialize(edges.filter(col("parent_id").isNotNull()).distinct())
    points = materialize(get_place_points(places).drop("weight"))
    parent_points = points.toDF("parent_id", "parent_point")
    distances = block_join(
        edges.join(points, "place_id"), parent_points, ["parent_id"]
    ).select(
        *edges.columns,
        haversine_km(col("point"), col("parent_point")).alias("distance_km"),
    )
    return (
        distances.unionByName(edges, allowMissingColumns=True)
        .groupBy("place_id", "parent_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )


def distance_to_place(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hotel row's distance to its assigned place; null if either lacks coordinates.

    If a place has multiple points, the closest is used.
    """
    hotels = read_table(
        spark, source, "hotels", "hotel_id", "place_id", "latitude", "longitude"
    )
    hotels = hotels.select("hotel_id", struct("place_id", point()).alias("spot"))
    locations = materialize(hotels.select("spot", "spot.place_id").distinct())
    points = materialize(get_place_points(read_coordinates(spark, source)))
    min_distance = F.min(haversine_km(col("spot.point"), col("point"))).alias(
        "distance_km"
    )
    distances = (
        block_join(locations, points, ["place_id"]).groupBy("spot").agg(min_distance)
    )
    return salted_join(hotels, distances, "spot").select(
        "hotel_id", "spot.place_id", "distance_km"
    )


def uncounted_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """List the hotels excluded from all medians, with the reason for exclusion."""
    has_chain = bool_or(array_contains("ids", col("place_id"))).alias("has_chain")
    known_places = materialize(
        parse_place_paths(read_paths(spark, source)).groupBy("place_id").agg(has_chain)
    )
    reason = (
        when(col("place_id").isNull(), "null_place")
        .when(col("has_chain").isNull(), "unknown_place")
        .when(~col("has_chain"), "broken_path")
        .when(col("nightly_price").isNull(), "null_price")
    )
    return (
        read_hotels(spark, source, "hotel_id")
        .join(known_places, "place_id", "left")
        .select("hotel_id", "place_id", "nightly_price", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, duplicate and conflicting keys in both input tables and the warehouse table."""
    audits = [
        _audit_key(name, read_table(spark, source, name), key)
        for name, key in ASSUMED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_key(table_name: str, df: DataFrame, key: str) -> DataFrame:
    row_count = col("rows")
    distinct_count = col("variants")
    has_key = col(key).isNotNull()
    key_counts = (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
    )
    return key_counts.agg(
        lit(table_name).alias("table_name"),
        _sum_or_zero(row_count).alias("row_count"),
        _sum_or_zero(when(~has_key, row_count)).alias("null_key_rows"),
        count(key).alias("distinct_keys"),
        _sum_or_zero(row_count - distinct_count).alias("repeated_rows"),
        count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        count_if(has_key & (distinct_count > 1)).alias("conflicting_keys"),
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def coordinate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List place rows with missing or suspect coordinates, and whether they contribute a price."""
    pricing = read_pricing(spark, source)
    flagged_places = pricing.places.withColumn("issue", coordinate_issue()).dropna(
        subset="issue"
    )
    gives_price = (has_coordinates() & col(PRICE_COLUMN).isNotNull()).alias(
        "gives_price"
    )
    return flagged_places.join(pricing.subtree, "place_id", "left").select(
        "place_id", "latitude", "longitude", "issue", gives_price
    )


def duplicate_places(
    spark: SparkSession, source: Source, *, radius_km: float = 1.0
) -> DataFrame:
    """Find pairs of places within ``radius_km`` with different ids but the same normalised name."""
    places = read_coordinates(spark, source, "place_name").dropna()
    name = normalised_name(col("place_name")).alias("name")
    normalised = materialize(places.select("place_id", name, point()).distinct())
    is_shared = (F.min("place_id") < F.max("place_id")).alias("shared")
    shared_names = (
        normalised.filter(col("name") != "")
        .groupBy("name")
        .agg(is_shared)
        .filter("shared")
    )
    candidates = materialize(
        normalised.join(materialize(shared_names), "name", "left_semi")
    )
    other_candidates = candidates.withColumnRenamed("place_id", "other_place_id")
    return (
        pairs_within(candidates, other_candidates, radius_km, on=["name"])
        .filter(col("place_id") < col("other_place_id"))
        .groupBy("place_id", "other_place_id")
        .agg(F.min("distance_km").alias("distance_km"))
    )


def hotel_price_outliers(
    spark: SparkSession, source: Source, *, max_score: float = 3.5, min_hotels: int = 5
) -> DataFrame:
    """Find price outliers within each place, such as amounts entered in cents.

    Uses the modified z-score, which is based on the median absolute deviation (MAD), so outliers
    cannot mask themselves by inflating the spread.
    """
    price = col("nightly_price")
    hotels = read_hotels(spark, source, "hotel_id").dropna(
        subset=["place_id", "nightly_price"]
    )
    price_counts = hotels.groupBy("place_id", price.alias("price")).agg(
        count("*").alias("weight")
    )
    medians = materialize(
        compute_exact_quantiles(price_counts, ["place_id"])
        .filter(col("priced_count") >= min_hotels)
        .select("place_id", col("median").alias("median_price"))
    )
    deviations = price_counts.join(medians, "place_id").withColumn(
        "price", F.abs(col("price") - col("median_price"))
    )
    mad_df = compute_exact_quantiles(
        deviations, ["place_id", "median_price"], {"spread": 0.5}
    )
    score = try_divide(_NORMAL_QUARTILE * (price - col("median_price")), "spread")
    return (
        hotels.join(materialize(mad_df), "place_id")
        .select(*hotels.columns, "median_price", score.alias("score"))
        .filter(F.abs("score") > max_score)
    )
