"""Shared input readers that select only the columns needed for pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from georollup.operators.changes import PLACE_COLUMNS
from georollup.operators.hierarchy import build_ancestor_closure, explode_chains
from georollup.operators.pricing import FILL_RADIUS_KM, PricingPipeline
from georollup.sources.tables import Source, read_table


def read_places(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "places", *PLACE_COLUMNS)


def read_paths(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "places", "place_id", "navigation_path")


def read_coordinates(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    columns = ["place_id", "latitude", "longitude", *extra_columns]
    return read_table(spark, source, "places", *columns)


def read_members(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ancestor closure with duplicates, for operators that can deduplicate more cheaply."""
    return explode_chains(read_paths(spark, source))


def read_closure(spark: SparkSession, source: Source) -> DataFrame:
    return build_ancestor_closure(read_paths(spark, source))


def read_hotels(spark: SparkSession, source: Source, *extra_columns: str) -> DataFrame:
    return read_table(
        spark, source, "hotels", *extra_columns, "place_id", "nightly_price"
    )


def read_pricing(
    spark: SparkSession, source: Source, radius_km: float = FILL_RADIUS_KM
) -> PricingPipeline:
    return PricingPipeline(
        read_places(spark, source), read_hotels(spark, source), radius_km
    )
