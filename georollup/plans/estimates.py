"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

A sketch has a bounded size regardless of row count and is built map-side before the shuffle, so
even the largest country needs no skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_contains,
    col,
    count,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
)

from georollup.functions import geo
from georollup.operators.changes import deduplicate_quotes
from georollup.operators.hierarchy import expand_to_ancestors
from georollup.operators.spatial import pairs_within
from georollup.plans.inputs import read_closure, read_coordinates, read_hotels
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table

#: Accuracy of ``approx_percentile``; the rank error is guaranteed to be at most 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
#: Size of a KLL quantile sketch; its rank error is below 0.7% with 99% confidence.
KLL_SIZE = 400
#: Log2 of a theta sketch's nominal entries; counts are exact up to that size, then within about 1%.
THETA_BITS = 13

WEEKLY_PERCENTILES = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}


def approx_subtree_median(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate every subtree's median price in one pass, with a rank error far below 1%."""
    hotels = read_hotels(spark, source).filter(col("nightly_price").isNotNull())
    return (
        expand_to_ancestors(hotels, read_closure(spark, source), keep_empty=True)
        .groupBy("place_id")
        .agg(
            count("nightly_price").alias("priced_count"),
            approx_percentile("nightly_price", 0.5, PERCENTILE_ACCURACY).alias(
                "approx_price"
            ),
        )
    )


def approx_quoted_hotels(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct hotels quoted in each place's subtree.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the result.
    """
    quotes = read_table(spark, source, "rate_quotes", "place_id", "hotel_id").dropna()
    sketches = quotes.groupBy("place_id").agg(
        theta_sketch_agg("hotel_id", THETA_BITS).alias("sketch")
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", THETA_BITS))
    return (
        expand_to_ancestors(sketches, read_closure(spark, source))
        .groupBy("place_id")
        .agg(estimate.alias("approx_hotel_count"))
    )


def approx_weekly_quote_percentiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    replace_days: Sequence[date | str] = (),
) -> DataFrame:
    """Estimate weekly price percentiles for each place by merging stored daily sketches.

    Quotes not yet in ``sketched_quotes`` are appended to it and merged into
    ``daily_quote_sketches``, so later runs can ingest any mix of new, late and duplicate quotes.
    Only the ``replace_days`` partitions are overwritten. Both tables track a load id, so a run
    interrupted between the two writes can be recovered by rerunning it.
    """
    output_dir = Output(spark, output)
    keys = ["place_id", "quote_day"]
    quote_table = output_dir.table("sketched_quotes", partition_by=["quote_day"])
    sketch_table = output_dir.table_starting_empty(
        "daily_quote_sketches",
        "place_id bigint, quote_day date, sketch binary, load int",
        partition_by=["quote_day"],
    )
    load_id = lit((sketch_table.read().agg(F.max("load")).first()[0] or 0) + 1)
    quotes = materialize(
        deduplicate_quotes(
            read_table(spark, source, "rate_quotes"), "place_id", "quoted_at"
        )
        .withColumns({"quote_day": to_date("quoted_at"), "load": load_id})
        .drop("quoted_at")
        .dropna()
    )
    days = lit(list(replace_days)).cast("array<date>")
    is_replaced = array_contains(days, col("quote_day"))
    if replace_days:
        replace_days_df = spark.range(1).select(explode(days).alias("quote_day"))
        quote_table.merge(
            quotes.filter(is_replaced), ["quote_day"], delete=replace_days_df
        )
    quote_table.append_new(quotes, "quote_id")

    place_sketches = (
        quote_table.read()
        .filter(col("load") == load_id)
        .groupBy(*keys)
        .agg(_build_sketch("price"))
    )
    incoming = materialize(
        expand_to_ancestors(place_sketches, read_closure(spark, source))
    )
    existing = (
        sketch_table.rows_like(incoming)
        .filter(~is_replaced)
        .join(incoming, keys, "left_semi")
    )
    merged = (
        incoming.unionByName(existing.drop("load")).groupBy(*keys).agg(_merged_sketch())
    )
    sketch_table.upsert(
        merged.withColumn("load", load_id),
        keys,
        delete=sketch_table.read().filter(is_replaced),
    )
    return weekly_percentiles(sketch_table.read())


def weekly_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Compute quote counts and percentiles per place and week using only the daily sketches."""
    return (
        daily_sketches.groupBy(
            "place_id", trunc("quote_day", "week").alias("week_start")
        )
        .agg(_merged_sketch())
        .select(
            "place_id",
            "week_start",
            kll_sketch_get_n_double("sketch").alias("quote_count"),
            *[
                _quantile(fraction).alias(name)
                for name, fraction in WEEKLY_PERCENTILES.items()
            ],
        )
    )


def approx_wide_circle_median(
    spark: SparkSession,
    source: Source,
    *,
    radius_km: float = 50.0,
    blur_km: float = 5.0,
) -> DataFrame:
    """Estimate the count and median price of the hotels within a large radius of each place.

    Places and hotels are snapped to a grid, each moving by less than half of ``blur_km``, so only
    hotels within ``blur_km`` of the boundary can be misclassified. The number of sketches merged
    per place is bounded regardless of hotel density.
    """
    grid_point = geo.snap_to_grid(col("point"), 0.49 * blur_km).alias("point")
    places = materialize(
        read_coordinates(spark, source)
        .dropna()
        .groupBy("place_id")
        .agg(F.min(geo.point()).alias("point"))
        .select("place_id", grid_point)
    )
    sketches = materialize(
        read_table(spark, source, "hotels", "nightly_price", "latitude", "longitude")
        .dropna()
        .select("nightly_price", geo.point())
        .groupBy(grid_point)
        .agg(_build_sketch("nightly_price"))
    )
    estimates = materialize(
        pairs_within(places.select("point").distinct(), sketches, radius_km)
        .groupBy("point")
        .agg(_merged_sketch())
        .select(
            "point",
            kll_sketch_get_n_double("sketch").alias("approx_hotel_count"),
            _quantile(0.5).alias("approx_price"),
        )
    )
    return (
        places.join(estimates, "point", "left")
        .drop("point")
        .fillna({"approx_hotel_count": 0})
    )


def _build_sketch(price_col: str) -> Column:
    return kll_sketch_agg_double(price_col, KLL_SIZE).alias("sketch")


def _merged_sketch() -> Column:
    return kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")


def _quantile(fraction: float) -> Column:
    return kll_sketch_get_quantile_double("sketch", lit(fraction))
