"""Price segments from budget to luxury, learned from each place's hotel price quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    struct,
    transform,
    try_divide,
)

from georollup.operators.hierarchy import compute_subtree_quantiles
from georollup.operators.ordering import with_running_totals
from georollup.plans.inputs import read_members, read_hotels
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source

PROFILE_QUANTILES = {"log_p25": 0.25, "log_p50": 0.5, "log_p75": 0.75}

#: K-means stops once another iteration would reassign at most this fraction of the places.
CONVERGENCE_TOLERANCE = 0.01

Centroid = list[float]


def learn_price_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segments: int = 5,
    min_hotels: int = 5,
) -> DataFrame:
    """Cluster places with enough hotels into segments, numbered by ascending price.

    Runs k-means on the log price quartiles. It is initialized from equal-frequency price bins
    rather than at random, so the segments are deterministic and never fit worse than those bins.
    Each segment's mean profile and size are written to the ``price_segments`` table.
    """
    hotels = read_hotels(spark, source).filter(col("nightly_price") > 0)
    prices = hotels.withColumnRenamed("nightly_price", "price")
    profiles = materialize(
        compute_subtree_quantiles(
            prices, read_members(spark, source), PROFILE_QUANTILES
        )
        .filter(col("priced_count") >= min_hotels)
        .select("place_id", *[log(name).alias(name) for name in PROFILE_QUANTILES])
    )
    clustered = _run_kmeans(
        materialize(_assign_quantile_segments(profiles, segments)), segments
    )

    sorted_means = sorted(
        _compute_segment_means(clustered).collect(), key=lambda mean: mean.log_p50
    )
    segment_order = lit([mean.segment for mean in sorted_means]).cast("array<int>")
    segment_rank = (
        array_position(segment_order, col("segment")).cast("int").alias("segment")
    )
    places = clustered.select("place_id", *PROFILE_QUANTILES, segment_rank)
    Output(spark, output).publish("price_segments", _compute_segment_means(places))
    return places


def _assign_quantile_segments(profiles: DataFrame, num_bins: int) -> DataFrame:
    """Add a ``segment`` column equivalent to ``ntile``, without a single-partition sort."""
    weighted = profiles.withColumns({"everywhere": lit(0), "weight": lit(1)})
    ranked = with_running_totals(weighted, ["everywhere"], ["log_p50", "place_id"])
    rank, total = col("before"), col("total")
    bin_size = floor(total / num_bins)
    remainder = total % num_bins
    segment = greatest(
        floor(rank / (bin_size + 1)), floor(try_divide(rank - remainder, bin_size))
    )
    return ranked.select(*profiles.columns, segment.cast("int").alias("segment"))


def _run_kmeans(profiles: DataFrame, segments: int) -> DataFrame:
    """Run Lloyd's algorithm, collecting only the centroids to the driver."""
    segment, means = col("segment"), sorted(_compute_segment_means(profiles).collect())
    num_places = sum(mean.place_count for mean in means)
    iteration = 0
    while means:
        centroids = [_row_to_centroid(mean) for mean in means]
        if len(centroids) < segments and (
            farthest := _find_farthest_profile(profiles, centroids)
        ):
            centroids.append(farthest)
        nearest = _nearest_centroid(centroids)["index"]
        reassigned = profiles.select(
            *PROFILE_QUANTILES, segment.alias("earlier"), nearest.alias("segment")
        )
        moved_count = count_if(col("segment") != col("earlier")).alias("moved")
        next_means = sorted(_compute_segment_means(reassigned, moved_count).collect())
        converged = (
            sum(mean.moved for mean in next_means) <= CONVERGENCE_TOLERANCE * num_places
        )
        # The initial bins may split identical profiles, so always apply at least one iteration.
        if iteration and converged and len(centroids) == len(means):
            break
        segment, means, iteration = nearest, next_means, iteration + 1
    return profiles.withColumn("segment", segment)


def _compute_segment_means(places: DataFrame, *extra_aggs: Column) -> DataFrame:
    return places.groupBy("segment").agg(
        *[avg(name).alias(name) for name in PROFILE_QUANTILES],
        count("*").alias("place_count"),
        *extra_aggs,
    )


def _row_to_centroid(row: Row) -> Centroid:
    return [row[name] for name in PROFILE_QUANTILES]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``index``."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        distance = sum(
            (col(name) - centroid[axis]) ** 2
            for axis, name in enumerate(PROFILE_QUANTILES)
        )
        return struct(distance.alias("distance"), index.alias("index"))

    return array_min(transform(lit(list(centroids)), distance_with_index))


def _find_farthest_profile(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the worst-fitting profile to reseed an empty cluster, or None if all fit exactly."""
    distances = profiles.select(
        _nearest_centroid(centroids)["distance"].alias("distance"), *PROFILE_QUANTILES
    )
    farthest = (
        distances.filter(col("distance") > 1e-18).agg(F.max(struct("*"))).first()[0]
    )
    return _row_to_centroid(farthest) if farthest else None
