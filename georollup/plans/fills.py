"""Alternative price imputation strategies for places that have no hotels of their own.

The distance between two places is the minimum over all pairs of their points, and each donor
counts once, so duplicate place rows do not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    struct,
    when,
)

from georollup.functions.paths import get_root_id
from georollup.functions.prices import nullify_placeholder
from georollup.operators.hierarchy import build_place_chains
from georollup.operators.nearest import knn_join
from georollup.operators.pricing import (
    FILL_RADIUS_KM,
    PRICE_COLUMN,
    PricingPipeline,
    compute_donor_medians,
)
from georollup.operators.skew import salted_join
from georollup.operators.spatial import (
    REGION_COLUMN,
    pairs_within,
    nearby_regions,
    with_region,
)
from georollup.operators.stand_ins import flag_duplicate_keys, with_representative_key
from georollup.plans.inputs import read_pricing
from georollup.scratch import ResultCollector, materialize, scratch_scope
from georollup.sources.output import Output
from georollup.sources.tables import Source


def nearest_priced_places(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest priced places for each unpriced place, with no distance limit."""
    nearest = _nearest_donors(read_pricing(spark, source), k=k)
    return nearest.select(
        "place_id", "position", "donor_place_id", "distance_km", "donor_price"
    )


def fill_from_nearest(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Fill missing prices from the nearest priced place within the radius."""
    pricing = read_pricing(spark, source)
    nearest = _nearest_donors(pricing, max_km=radius_km)
    return _fill_missing_prices(
        pricing, nearest, col("donor_price"), "donor_place_id", "distance_km"
    )


def fill_distance_weighted(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Fill missing prices with the mean price in the radius, weighted by 1 / (1 + distance in km)."""
    pricing = read_pricing(spark, source)
    # Co-located places have identical distances, so join only one representative per location.
    representative_id = col("stand_in.place_id")
    recipients = with_representative_key(pricing.recipients, ["place_id"], ["point"])
    query_points = recipients.filter(representative_id == col("place_id")).select(
        "place_id", "point", "several"
    )
    donors = materialize(
        with_representative_key(pricing.donors, ["place_id"], ["point"])
        .groupBy(
            representative_id.alias("donor_id"),
            "point",
            col("several").alias("donor_several"),
        )
        .agg(F.count("*").alias("donors"), avg(PRICE_COLUMN).alias("price"))
    )
    means = materialize(
        _weighted_means(pairs_within(materialize(query_points), donors, radius_km))
    )
    imputed = (
        recipients.select("place_id", representative_id.alias("asked_by"))
        .distinct()
        .join(means.withColumnRenamed("place_id", "asked_by"), "asked_by")
    )
    return _fill_missing_prices(pricing, imputed, col("mean"), _donor_count())


def _weighted_means(pairs: DataFrame) -> DataFrame:
    # Only a donor that can match more than once needs its own group, to keep its nearest point.
    dedup_key = when(col("several") | col("donor_several"), col("donor_id"))
    weight, price = col("weight"), col("price")
    # Clamp the mean, since floating-point error could push it outside the min/max price range.
    mean = least(
        F.max(price), greatest(F.min(price), F.sum(weight * price) / F.sum(weight))
    )

    def sum_deduplicated(name: str) -> Column:
        return (
            when(col("donor").isNull(), F.sum(name)).otherwise(F.max(name)).alias(name)
        )

    inverse_distance = 1 / (1 + col("distance_km"))
    return (
        pairs.withColumns(
            {"donor": dedup_key, "weight": col("donors") * inverse_distance}
        )
        .groupBy("place_id", "donor")
        .agg(
            mean.alias("price"), sum_deduplicated("weight"), sum_deduplicated("donors")
        )
        .groupBy("place_id")
        .agg(mean.alias("mean"), F.sum("donors").alias("donor_count"))
    )


def fill_within_root(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Fill missing prices only from donors under the same root, to avoid imputing across borders."""
    pricing = read_pricing(spark, source)
    chains = build_place_chains(pricing.places)
    roots = materialize(
        chains.select("place_id", get_root_id("chain").alias("root_id")).distinct()
    )
    recipients = materialize(pricing.recipients.join(roots, "place_id"))
    donors = materialize(pricing.donors.join(roots, "place_id"))
    medians = compute_donor_medians(recipients, donors, radius_km, on=["root_id"])
    return _fill_missing_prices(
        pricing, medians, nullify_placeholder("median"), _donor_count()
    )


def fill_expanding_radius(
    spark: SparkSession, source: Source, *, radii_km: Sequence[int] = (10, 25, 50)
) -> DataFrame:
    """Fill missing prices with the median from the smallest radius that contains a donor."""
    pricing = read_pricing(spark, source)
    # Each search scans both sides several times, so materialize the donors and pending recipients.
    donors = materialize(pricing.donors)
    results = ResultCollector(spark)
    pending = pricing.recipients.select("place_id", "point")
    matched = None
    for radius_km in sorted(radii_km):
        if matched is not None:
            pending = materialize(pending.join(matched, "place_id", "left_anti"))
        matched = compute_donor_medians(pending, donors, radius_km)
        matched = results.add(matched.withColumn("radius_km", lit(radius_km)))
    fill_radius = (
        when(col(PRICE_COLUMN).isNotNull(), 0)
        .otherwise(col("radius_km"))
        .alias("radius_km")
    )
    return _fill_missing_prices(
        pricing,
        results.rows(),
        nullify_placeholder("median"),
        fill_radius,
        _donor_count(),
    )


def fill_until_stable(
    spark: SparkSession, source: Source, *, radius_km: float = FILL_RADIUS_KM
) -> DataFrame:
    """Fill missing prices iteratively, using newly filled places as donors, until convergence.

    Each iteration only needs the previous iteration's results as donors, because any place near
    an older donor would already be priced. Places left unpriced by the first iteration are written
    once, bucketed by region. Later iterations read only the regions around their donors. No place
    in range of those donors can have been priced more than two iterations earlier, so only the
    last two iterations' results need to be excluded.
    """
    pricing = read_pricing(spark, source)
    results = ResultCollector(spark)

    def run_iteration(
        pending: DataFrame, donors: DataFrame, points: DataFrame, iteration: int
    ) -> DataFrame:
        matched = points.join(
            compute_donor_medians(pending, donors, radius_km), "place_id"
        )
        price = col("median").alias(PRICE_COLUMN)
        iteration_col = lit(iteration).alias("wave")
        return results.add(matched.select("place_id", "point", price, iteration_col))

    donors = run_iteration(pricing.recipients, pricing.donors, pricing.recipients, 1)
    remaining = materialize(pricing.recipients.join(donors, "place_id", "left_anti"))
    remaining = with_region(flag_duplicate_keys(remaining, "place_id"))
    unpriced_table = Output(spark).table_starting_as(
        "unpriced", remaining, bucket_by=[REGION_COLUMN]
    )
    # A place matched at one point becomes a donor at all of its points, regardless of region.
    multi_point_places = materialize(remaining.filter("several"))
    recently_filled = []
    for iteration in count(2):
        if donors.isEmpty():
            break
        with scratch_scope(spark):
            pending = unpriced_table.rows_like(nearby_regions(donors, radius_km))
            if recently_filled:
                pending = pending.join(
                    reduce(DataFrame.union, recently_filled), "place_id", "left_anti"
                )
            pending = materialize(pending)
            points = pending.filter(~col("several")).unionByName(multi_point_places)
            donors = run_iteration(pending, donors, points, iteration)
        recently_filled = [*recently_filled[-1:], donors]
    fill_round = when(col(PRICE_COLUMN).isNotNull(), 0).otherwise(col("wave"))
    imputed = (
        results.rows()
        .select("place_id", col(PRICE_COLUMN).alias("median"), "wave")
        .distinct()
    )
    return _fill_missing_prices(
        pricing, imputed, col("median"), fill_round.alias("fill_round")
    )


def fill_from_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Fall back to the nearest priced ancestor's subtree price where the neighbour fill finds none."""
    pricing = read_pricing(spark, source)
    prices = materialize(pricing.prices)
    unpriced = pricing.places.join(
        prices.filter(col(PRICE_COLUMN).isNull()), "place_id", "left_semi"
    )
    ancestor_prices = pricing.subtree.filter(col(PRICE_COLUMN).isNotNull()).select(
        col("place_id").alias("ancestor_id"), col(PRICE_COLUMN).alias("price")
    )
    exploded_chain = posexplode(reverse("chain")).alias("levels_up", "ancestor_id")
    ancestors = materialize(
        build_place_chains(unpriced).select("place_id", exploded_chain)
    )
    inherited = (
        salted_join(ancestors, ancestor_prices, "ancestor_id")
        .filter(col("price").isNotNull())
        .groupBy("place_id")
        .agg(F.min(struct("levels_up", "ancestor_id", "price")).alias("closest"))
    )
    return prices.join(inherited, "place_id", "left").select(
        "place_id",
        coalesce(PRICE_COLUMN, "closest.price").alias(PRICE_COLUMN),
        "closest.ancestor_id",
        "closest.levels_up",
    )


def _nearest_donors(pricing: PricingPipeline, **knn_options: float) -> DataFrame:
    donor = struct(
        col("place_id").alias("donor_place_id"), col(PRICE_COLUMN).alias("donor_price")
    )
    donors = pricing.donors.withColumn("donor", donor)
    nearest = knn_join(pricing.recipients, donors, ["place_id"], "donor", **knn_options)
    return nearest.select("place_id", "donor.*", "distance_km", "position")


def _fill_missing_prices(
    pricing: PricingPipeline,
    imputed: DataFrame,
    price: Column,
    *extra_columns: Column | str,
) -> DataFrame:
    """Return every place with its subtree price, falling back to the imputed price."""
    return pricing.subtree.join(imputed, "place_id", "left").select(
        "place_id", coalesce(PRICE_COLUMN, price).alias(PRICE_COLUMN), *extra_columns
    )


def _donor_count() -> Column:
    return coalesce("donor_count", lit(0)).alias("donor_count")
