"""Intermediate stages of the main job, exposed as tables for reuse or for tracing a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from georollup.functions.prices import nullify_placeholder
from georollup.operators.hierarchy import parse_place_paths, build_place_chains
from georollup.operators.pricing import (
    FILL_RADIUS_KM,
    PRICE_COLUMN,
    split_donors_and_recipients,
    fill_missing_prices,
    compute_neighbour_prices,
    compute_subtree_prices,
    with_fallback,
    with_points,
)
from georollup.operators.quantiles import compute_exact_quantiles
from georollup.operators.spatial import pairs_within
from georollup.operators.stand_ins import flag_duplicate_keys
from georollup.plans.inputs import (
    read_closure,
    read_coordinates,
    read_hotels,
    read_members,
    read_paths,
    read_pricing,
)
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table


def parse_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the navigation path of each place row into an array of ids."""
    return parse_place_paths(read_paths(spark, source)).withColumnRenamed(
        "ids", "path_ids"
    )


def list_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each path after the place's own id, dropping rows whose path lacks that id."""
    return build_place_chains(read_paths(spark, source)).withColumnRenamed(
        "chain", "ancestor_ids"
    )


def explode_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each ancestor chain into one row per id, without deduplicating."""
    return read_members(spark, source)


def ancestor_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each place with itself and with every ancestor in its paths."""
    return read_closure(spark, source)


def hotels_by_ancestor(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List each hotel under its place and every ancestor, keeping places without hotels.

    Writes the ``hotels_by_ancestor`` table.
    """
    hotels = read_hotels(spark, source, "hotel_id")
    closure = materialize(read_closure(spark, source))
    # Avoid an outer join: Spark could not split a skewed key (a large city's hotels) across tasks.
    without_hotels = closure.join(
        hotels.select("place_id").distinct(), "place_id", "left_anti"
    )
    ancestor_hotels = (
        closure.join(hotels.withColumn("has_hotel", lit(True)), "place_id")
        .unionByName(
            without_hotels.withColumn("has_hotel", lit(False)), allowMissingColumns=True
        )
        .select("parent_place_id", "place_id", "hotel_id", "nightly_price", "has_hotel")
    )
    return Output(spark, output).publish("hotels_by_ancestor", ancestor_hotels)


def grouped_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median price of the hotels attached directly to each place."""
    hotels = read_hotels(spark, source).filter(col("place_id").isNotNull())
    medians = compute_exact_quantiles(
        hotels.withColumnRenamed("nightly_price", "price"), ["place_id"]
    )
    return medians.select(
        "place_id",
        col("row_count").alias("hotel_count"),
        "priced_count",
        nullify_placeholder("median").alias("median_price"),
    )


def subtree_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median price of all hotels in each place's subtree."""
    prices = compute_subtree_prices(
        read_members(spark, source), read_hotels(spark, source)
    )
    return prices.select("place_id", PRICE_COLUMN)


def attach_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the donor (priced) and recipient (unpriced) points with their source row counts."""
    pricing = read_pricing(spark, source)
    donors = pricing.donors.withColumn("role", lit("donor"))
    points = donors.unionByName(pricing.recipients.withColumn("role", lit("recipient")))
    return points.select(
        "place_id", "role", PRICE_COLUMN, "point.*", col("weight").alias("row_count")
    )


def radius_join(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Join each unpriced place to every priced place in range, keeping the minimum distance."""
    pricing = read_pricing(spark, source)
    donors, recipients = split_donors_and_recipients(
        flag_duplicate_keys(pricing.located, "place_id")
    )
    renames = {
        "place_id": "donor_place_id",
        PRICE_COLUMN: "donor_price",
        "several": "donor_several",
    }
    pairs = pairs_within(
        recipients.select("place_id", "point", "several"),
        donors.select(*renames, "point").withColumnsRenamed(renames),
        radius_km,
    )
    # Only places with multiple points can produce duplicate pairs, so the rest skip the shuffle.
    needs_dedup = col("several") | col("donor_several")
    deduplicated = (
        pairs.filter(needs_dedup)
        .groupBy("place_id", "donor_place_id")
        .agg(
            F.min("distance_km").alias("distance_km"),
            F.min("donor_price").alias("donor_price"),
        )
    )
    return deduplicated.unionByName(
        pairs.filter(~needs_dedup).select(*deduplicated.columns)
    )


def neighbour_median(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Compute the median neighbour price for each unpriced place with a priced place in range."""
    return read_pricing(spark, source, radius_km).neighbours.select(
        col("place_id").alias("unfilled_place_id"),
        col(PRICE_COLUMN).alias(f"unfilled_{PRICE_COLUMN}"),
    )


def candidate_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each place's subtree price and neighbour price before they are coalesced."""
    pricing = read_pricing(spark, source)
    return with_fallback(pricing.subtree, pricing.neighbours).select(
        "place_id",
        col(PRICE_COLUMN).alias("subtree_price"),
        col("fallback_price").alias("neighbour_price"),
    )


def fill_from_neighbours(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Impute missing warehouse prices from nearby priced rows, without reading hotels."""
    warehouse_prices = read_table(spark, source, "warehouse_prices")
    price_counts = warehouse_prices.groupBy("place_id", PRICE_COLUMN).count()
    points = materialize(with_points(price_counts, read_coordinates(spark, source)))
    donors, recipients = split_donors_and_recipients(points)
    donors = donors.withColumn("weight", col("weight") * col("count"))
    return fill_missing_prices(
        warehouse_prices,
        materialize(compute_neighbour_prices(recipients, donors, radius_km)),
    )
