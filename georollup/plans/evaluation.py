"""Evaluate price quality: provenance, coverage and the error of neighbour-based imputation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from georollup.functions.geo import has_coordinates
from georollup.functions.paths import get_root_id
from georollup.operators.hierarchy import build_ancestor_closure, build_place_chains
from georollup.operators.nearest import knn_join
from georollup.operators.pricing import (
    FILL_RADIUS_KM,
    PRICE_COLUMN,
    PricingPipeline,
    compute_donor_medians,
    with_fallback,
)
from georollup.operators.quantiles import compute_exact_quantiles, compute_global_median
from georollup.operators.spatial import pairs_within
from georollup.plans.inputs import read_pricing
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source

log = logging.getLogger(__name__)


def price_provenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each place's price with its source and sample size, or the reason it is missing."""
    pricing = read_pricing(spark, source)
    location_flags = pricing.places.groupBy("place_id").agg(
        bool_or(has_coordinates()).alias("located")
    )
    has_subtree_price = col(PRICE_COLUMN).isNotNull()
    has_fallback = col("fallback_price").isNotNull()
    price_source = (
        when(has_subtree_price, "subtree")
        .when(has_fallback, "neighbours")
        .when(col("located").isNull(), "no_place_row")
        .when(~col("located"), "no_coordinates")
        .otherwise("no_neighbour_price")
    )
    support = (
        when(has_subtree_price, col("support"))
        .when(has_fallback, col("fallback_support"))
        .otherwise(0)
    )
    return (
        with_fallback(pricing.subtree, pricing.neighbours)
        .join(location_flags, "place_id", "left")
        .select(
            "place_id",
            coalesce(PRICE_COLUMN, "fallback_price").alias(PRICE_COLUMN),
            price_source.alias("source"),
            support.alias("support"),
        )
    )


def price_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of places priced before and after imputation, per root and overall."""
    pricing = read_pricing(spark, source)
    places = materialize(with_fallback(pricing.subtree, pricing.neighbours))
    members = (
        build_place_chains(pricing.places)
        .select(
            get_root_id("chain").alias("root_id"), explode("chain").alias("place_id")
        )
        .distinct()
    )
    per_root = (
        members.join(places, "place_id").groupBy("root_id").agg(*_coverage_metrics())
    )
    return per_root.unionByName(
        places.agg(*_coverage_metrics()), allowMissingColumns=True
    )


def _coverage_metrics() -> list[Column]:
    place_count = count("*")
    subtree_count = count(PRICE_COLUMN)
    filled_count = count("fallback_price")
    return [
        place_count.alias("place_count"),
        subtree_count.alias("subtree_count"),
        filled_count.alias("filled_count"),
        (place_count - subtree_count - filled_count).alias("unpriced_count"),
        try_divide(subtree_count, place_count).alias("subtree_share"),
        try_divide(subtree_count + filled_count, place_count).alias("priced_share"),
    ]


def radius_sweep(
    spark: SparkSession, source: Source, *, radii_km: Sequence[int] = (1, 2, 5, 10, 25)
) -> DataFrame:
    """Compute fill counts and the leave-one-out error on known prices for each radius."""
    pricing = read_pricing(spark, source)
    radii_km = sorted(set(radii_km))
    max_radius_km = radii_km[-1]
    exploded_radii = explode(lit(radii_km)).alias("radius_km")

    donors = pricing.donors.withColumnRenamed("place_id", "donor_id")
    nearest = knn_join(
        pricing.recipients, donors, ["place_id"], "donor_id", max_km=max_radius_km
    )
    unpriced_count = pricing.subtree.filter(col(PRICE_COLUMN).isNull()).count()
    counts = array(*[_fill_counts(radius_km, unpriced_count) for radius_km in radii_km])
    fill_stats = nearest.agg(counts.alias("counts")).select(inline("counts"))

    keys = ["place_id", "radius_km"]
    price = col(PRICE_COLUMN)
    centres = donors.select(
        col("donor_id").alias("place_id"),
        "donor_id",
        "point",
        price.alias("price"),
        exploded_radii,
    )
    actual_prices = pricing.subtree.filter(price.isNotNull()).select(
        "place_id", price.alias("price")
    )
    estimates = compute_donor_medians(
        centres,
        pricing.donors,
        max_radius_km,
        keys=keys,
        own_radius="radius_km",
        without_own=True,
    )
    errors = estimates.join(actual_prices, "place_id").select(
        "radius_km", F.abs(col("median") - col("price")).alias("price")
    )
    return fill_stats.join(
        compute_exact_quantiles(errors, ["radius_km"]), "radius_km", "left"
    ).select(
        *fill_stats.columns,
        coalesce("priced_count", lit(0)).alias("tested_count"),
        col("median").alias("median_abs_error"),
    )


def _fill_counts(radius_km: int, unpriced_count: int) -> Column:
    filled_count = count_if(col("distance_km") <= radius_km)
    return struct(
        lit(radius_km).alias("radius_km"),
        filled_count.alias("filled_count"),
        (unpriced_count - filled_count).alias("unfilled_count"),
    )


def neighbour_holdout_error(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    radius_km: float = FILL_RADIUS_KM,
) -> DataFrame:
    """Estimate each known price from donors within the radius that share no hotels with the place.

    The median absolute error is logged and written to the ``holdout_error`` table.
    """
    pricing = read_pricing(spark, source)
    excluded_donors = materialize(_relative_prices_in_radius(pricing, radius_km))
    estimates = compute_donor_medians(
        pricing.donors, pricing.donors, radius_km, without=excluded_donors
    )
    predictions = materialize(
        pricing.subtree.filter(col(PRICE_COLUMN).isNotNull())
        .join(estimates, "place_id", "left")
        .select(
            "place_id",
            col(PRICE_COLUMN).alias("actual_price"),
            coalesce("donor_count", lit(0)).alias("peer_count"),
            col("median").alias("estimated_price"),
        )
    )
    errors = predictions.select(
        F.abs(col("estimated_price") - col("actual_price")).alias("price")
    )
    summary = compute_global_median(errors).toDF("estimated_count", "median_abs_error")
    summary = Output(spark, output).publish("holdout_error", summary)
    log.info("prices predicted from neighbours: %s", summary.first().asDict())
    return predictions


def _relative_prices_in_radius(pricing: PricingPipeline, radius_km: float) -> DataFrame:
    """Return each donor's own price and those of its ancestors and descendants within the radius."""
    place_id = col("place_id")
    ancestor_id = col("parent_place_id")
    price = col(PRICE_COLUMN)
    descendants = materialize(
        pricing.donors.join(build_ancestor_closure(pricing.places), "place_id")
    )
    ancestors = pricing.donors.select(
        place_id.alias("parent_place_id"), price.alias("above"), "point"
    )
    symmetric_pairs = array(
        struct(place_id, ancestor_id.alias("donor_id"), col("above").alias("price")),
        struct(
            ancestor_id.alias("place_id"),
            place_id.alias("donor_id"),
            price.alias("price"),
        ),
    )
    related_pairs = pairs_within(
        descendants, ancestors, radius_km, on=["parent_place_id"]
    )
    self_pairs = pricing.donors.select(
        place_id, place_id.alias("donor_id"), price.alias("price")
    )
    return (
        related_pairs.select(inline(symmetric_pairs)).unionByName(self_pairs).distinct()
    )
