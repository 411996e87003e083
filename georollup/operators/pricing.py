"""Compute the representative nightly price of each place.

A place's *subtree price* is the median price of all hotels in it and its descendants. Places
that have one are *donors*. The others, the *recipients*, are imputed with the median price of
nearby donors. Imputed prices are never used to impute other places.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from georollup.functions.geo import has_coordinates, point
from georollup.functions.prices import nullify_placeholder
from georollup.operators.circles import compute_radius_medians
from georollup.operators.hierarchy import explode_chains, compute_subtree_quantiles
from georollup.operators.skew import repartition_unless_skewed
from georollup.scratch import materialize

PRICE_COLUMN = "representative_nightly_price"
FILL_RADIUS_KM = 10.0


def compute_subtree_prices(
    members: DataFrame, hotels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each ancestor's subtree price and its number of priced hotels (``support``).

    With ``by``, return one price per combination of these hotel columns present in the subtree.
    """
    prices = hotels.withColumnRenamed("nightly_price", "price")
    return _medians_to_prices(
        compute_subtree_quantiles(prices, members, by=by, keep_empty=not by), by
    )


def get_place_points(places: DataFrame) -> DataFrame:
    """Return each distinct ``point`` per ``place_id``, with its row count as ``weight``."""
    valid_places = places.filter(col("place_id").isNotNull() & has_coordinates())
    point_counts = valid_places.groupBy("place_id", "latitude", "longitude").count()
    return point_counts.select("place_id", point(), col("count").alias("weight"))


def with_points(prices: DataFrame, places: DataFrame) -> DataFrame:
    """Join each price row to every point of its place, dropping places without coordinates."""
    return prices.join(get_place_points(places), "place_id")


def split_donors_and_recipients(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into donors (non-null price) and recipients (null price)."""
    return prices.filter(col(PRICE_COLUMN).isNotNull()), prices.filter(
        col(PRICE_COLUMN).isNull()
    )


def compute_neighbour_prices(
    recipients: DataFrame,
    donors: DataFrame,
    radius_km: float = FILL_RADIUS_KM,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the median donor price and ``support`` for each recipient with donors in range.

    Place rows are not deduplicated, so a donor listed twice has double the weight.
    """
    prices = donors.withColumnRenamed(PRICE_COLUMN, "price")
    return _medians_to_prices(
        compute_radius_medians(recipients, prices, ["place_id", *by], radius_km, on=by),
        by,
    )


def compute_donor_medians(
    centres: DataFrame,
    donors: DataFrame,
    radius_km: float = FILL_RADIUS_KM,
    *,
    keys: Sequence[str] = ("place_id",),
    **options: Any,
) -> DataFrame:
    """Compute ``donor_count`` and ``median`` over the distinct donors in range of each centre.

    Options are passed to :func:`compute_radius_medians`; ``without`` identifies donors to exclude
    by ``donor_id``.
    """
    prices = donors.withColumnsRenamed({"place_id": "donor_id", PRICE_COLUMN: "price"})
    medians = compute_radius_medians(
        centres, prices, keys, radius_km, once_per="donor_id", **options
    )
    return medians.withColumnRenamed("priced_count", "donor_count")


def with_fallback(prices: DataFrame, fallback: DataFrame) -> DataFrame:
    """Left join ``fallback`` on ``place_id``, adding its values as ``fallback_*`` columns."""
    renamed = fallback.select(
        "place_id",
        col(PRICE_COLUMN).alias("fallback_price"),
        col("support").alias("fallback_support"),
    )
    return prices.join(renamed, "place_id", "left")


def fill_missing_prices(prices: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill null prices in ``prices`` with the matching price from ``fallback``."""
    price = coalesce(PRICE_COLUMN, "fallback_price").alias(PRICE_COLUMN)
    return with_fallback(prices, fallback).select("place_id", price)


class PricingPipeline:
    """Pricing stages for one set of places and hotels, each computed on first access."""

    def __init__(
        self, places: DataFrame, hotels: DataFrame, radius_km: float = FILL_RADIUS_KM
    ):
        self.places = places
        self.hotels = hotels
        self.radius_km = radius_km

    @cached_property
    def subtree(self) -> DataFrame:
        """One row per ancestor, with its subtree price."""
        return materialize(
            compute_subtree_prices(explode_chains(self.places), self.hotels)
        )

    @cached_property
    def located(self) -> DataFrame:
        """One row per point of an ancestor, with its subtree price."""
        places = repartition_unless_skewed(
            self.places.dropna(subset="place_id"), ["place_id"]
        )
        return materialize(
            with_points(self.subtree.select("place_id", PRICE_COLUMN), places)
        )

    @property
    def donors(self) -> DataFrame:
        """One row per point of a place with a subtree price."""
        return split_donors_and_recipients(self.located)[0]

    @property
    def recipients(self) -> DataFrame:
        """One row per point of a place without a subtree price."""
        return split_donors_and_recipients(self.located)[1]

    @cached_property
    def neighbours(self) -> DataFrame:
        """One row per recipient with a donor in range."""
        return compute_neighbour_prices(self.recipients, self.donors, self.radius_km)

    @cached_property
    def prices(self) -> DataFrame:
        """One row per ancestor, with its representative price."""
        return fill_missing_prices(self.subtree, self.neighbours)


def _medians_to_prices(medians: DataFrame, by: Sequence[str]) -> DataFrame:
    return medians.select(
        "place_id",
        *by,
        nullify_placeholder("median").alias(PRICE_COLUMN),
        col("priced_count").alias("support"),
    )
