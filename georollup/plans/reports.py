"""Reports that roll hotels and prices up the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
)

from georollup.functions.paths import get_parent_id, get_root_id
from georollup.operators.hierarchy import (
    build_place_chains,
    compute_subtree_quantiles,
    expand_to_ancestors,
)
from georollup.operators.ordering import count_smaller, top_k
from georollup.operators.pricing import PRICE_COLUMN
from georollup.operators.skew import salted_join
from georollup.plans.inputs import (
    read_closure,
    read_hotels,
    read_members,
    read_paths,
    read_pricing,
)
from georollup.scratch import materialize
from georollup.sources.tables import Source, read_table

QUARTILES = {
    "min_price": 0.0,
    "p25_price": 0.25,
    "median_price": 0.5,
    "p75_price": 0.75,
    "max_price": 1.0,
}


def subtree_price_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact min, max and quartiles of hotel prices in each place's subtree."""
    prices = read_hotels(spark, source).withColumnRenamed("nightly_price", "price")
    return compute_subtree_quantiles(prices, read_members(spark, source), QUARTILES)


def subtree_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each subtree's descendant count, direct child count, height and hotel count."""
    chains = build_place_chains(read_paths(spark, source))
    ancestor = col("ancestor_id")
    relative_depth = array_position(reverse("chain"), ancestor).cast("int") - 1
    pairs = (
        chains.withColumn("ancestor_id", explode("chain"))
        .groupBy("place_id", "ancestor_id")
        .agg(
            F.max(relative_depth).alias("height"),
            bool_or(relative_depth == 1).alias("is_child"),
        )
    )
    hotel_counts = (
        read_table(spark, source, "hotels", "place_id").groupBy("place_id").count()
    )
    return (
        pairs.join(hotel_counts, "place_id", "left")
        .groupBy("ancestor_id")
        .agg(
            count_if(col("place_id") != ancestor).alias("descendant_count"),
            count_if("is_child").alias("child_count"),
            F.max("height").alias("height"),
            coalesce(F.sum("count"), lit(0)).alias("hotel_count"),
        )
        .withColumnRenamed("ancestor_id", "place_id")
    )


def place_breadcrumbs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each place's ordered ancestor ids and a breadcrumb of their names."""
    places = read_table(
        spark, source, "places", "place_id", "navigation_path", "place_name"
    )
    names = materialize(
        places.filter(col("place_name") != "")
        .groupBy(col("place_id").alias("ancestor_id"))
        .agg(F.min("place_name").alias("name"))
    )
    label = coalesce("name", concat(lit("#"), col("ancestor_id").cast("string")))
    # Each group is a single chain, so collect_list is bounded by the path length.
    sorted_ancestors = sort_array(
        collect_list(struct("step", "ancestor_id", label.alias("label")))
    )
    exploded_chains = materialize(
        build_place_chains(places)
        .groupBy("place_id")
        .agg(array_distinct(F.min("chain")).alias("chain"))
        .select("place_id", posexplode("chain").alias("step", "ancestor_id"))
    )
    return (
        salted_join(exploded_chains, names, "ancestor_id")
        .groupBy("place_id")
        .agg(sorted_ancestors.alias("trail"))
        .select(
            "place_id",
            col("trail.ancestor_id").alias("ancestor_ids"),
            array_join("trail.label", " > ").alias("breadcrumb"),
        )
    )


def cheapest_hotels_per_place(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return the ``k`` cheapest hotels in each place's subtree.

    A hotel outside the top k of its own place cannot be in the top k of any ancestor, so only
    each place's top k are expanded to its ancestors.
    """

    def select_cheapest(hotels: DataFrame) -> DataFrame:
        min_price = F.min("nightly_price").alias("nightly_price")
        hotel_prices = hotels.groupBy("place_id", "hotel_id").agg(min_price)
        return top_k(hotel_prices, ["place_id"], ["nightly_price", "hotel_id"], k)

    hotels = (
        read_hotels(spark, source, "hotel_id").dropna().filter(col("nightly_price") > 0)
    )
    cheapest = select_cheapest(
        expand_to_ancestors(select_cheapest(hotels), read_closure(spark, source))
    )
    return cheapest.select("place_id", "position", "hotel_id", "nightly_price")


def hotel_price_rank(spark: SparkSession, source: Source) -> DataFrame:
    """For each hotel, count the cheaper hotels under its place and under each ancestor."""
    hotels = read_hotels(spark, source, "hotel_id").filter(
        col("nightly_price").isNotNull()
    )
    ancestor_hotels = expand_to_ancestors(hotels, read_closure(spark, source))
    return count_smaller(ancestor_hotels, ["place_id"], "nightly_price").select(
        "hotel_id",
        col("place_id").alias("ancestor_id"),
        "nightly_price",
        col("total").alias("priced_count"),
        col("before").alias("cheaper_count"),
        (col("before") / col("total")).alias("cheaper_share"),
    )


def price_against_parent(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratio of each place's price to the prices of its parent and its root."""
    pricing = read_pricing(spark, source)
    prices = materialize(pricing.prices.filter(col(PRICE_COLUMN).isNotNull()))
    ratios = (
        build_place_chains(pricing.places)
        .filter(size("chain") > 1)
        .groupBy("place_id")
        .agg(
            F.min(get_parent_id("chain")).alias("parent_id"),
            F.min(get_root_id("chain")).alias("root_id"),
        )
        .join(prices, "place_id")
    )
    for level in ("parent", "root"):
        divisors = prices.filter(col(PRICE_COLUMN) > 0).toDF(f"{level}_id", "divisor")
        ratios = (
            salted_join(materialize(ratios), divisors, f"{level}_id")
            .withColumn(f"{level}_ratio", col(PRICE_COLUMN) / col("divisor"))
            .drop("divisor")
        )
    return ratios.select(
        "place_id", PRICE_COLUMN, "parent_id", "parent_ratio", "root_id", "root_ratio"
    )
