"""Exact medians from counts, for groups too numerous and too large to materialize.

All groups share one price table, for example overlapping circles over a city's hotels. Prices are
ranked once. Each pass counts a group's prices per rank band and keeps the band containing the
median, and the next pass subdivides only that band. Every pass therefore outputs a few rows per
group, regardless of how many prices it has or how tightly they are clustered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, shiftright, struct, when

from georollup.operators.ordering import count_smaller
from georollup.scratch import materialize
from georollup.session import CIRCLE_ROWS

BAND, WIDE_BAND = "_band", "_wide_band"

#: Takes the prices with their ``BAND`` and ``WIDE_BAND``, and the (keys, ``WIDE_BAND``) rows to
#: count, or None for all. Returns rows of the keys, ``BAND`` and ``weight``, where the weights sum
#: to each group's price count in that band.
PriceCounter = Callable[[DataFrame, DataFrame | None], DataFrame]

# A band is a bit prefix of the rank, so each band nests within a single parent band.
_BITS_PER_PASS = 5


def compute_medians_by_bands(
    prices_df: DataFrame,
    keys: Sequence[str],
    count_prices: PriceCounter,
    excluded_df: DataFrame | None = None,
) -> DataFrame:
    """Return the keys, ``priced_count`` and ``median`` of each group counted by ``count_prices``.

    ``excluded_df`` holds the keys and ``price`` of each occurrence to subtract from the counts.
    """
    keys = list(keys)
    ranked_df = count_smaller(prices_df.withColumn("_all", lit(0)), ["_all"], "price")
    prices_df = materialize(
        ranked_df.select(*prices_df.columns, col("before").alias("_rank"))
    )
    if excluded_df is not None:
        price_ranks_df = materialize(prices_df.select("price", "_rank").distinct())
        excluded_df = materialize(
            excluded_df.join(price_ranks_df, "price").withColumn("weight", lit(-1))
        )

    def refine_bands(
        median_bands_df: DataFrame | None, wide_band: Column, band: Column
    ) -> DataFrame:
        band_cols = {WIDE_BAND: wide_band, BAND: band}
        target_bands_df, adjustment_dfs = None, (
            [] if excluded_df is None else [excluded_df.withColumns(band_cols)]
        )
        if median_bands_df is not None:
            target_bands_df = median_bands_df.select(*keys, col(BAND).alias(WIDE_BAND))
            adjustment_dfs = [
                df.join(target_bands_df, target_bands_df.columns, "left_semi")
                for df in adjustment_dfs
            ]
            adjustment_dfs.append(_tail_weights(median_bands_df, keys))
        return _find_median_bands(
            [
                count_prices(prices_df.withColumns(band_cols), target_bands_df),
                *adjustment_dfs,
            ],
            keys,
        )

    max_band_rows = CIRCLE_ROWS.of(prices_df.sparkSession)
    remaining_bits = prices_df.count().bit_length()
    median_bands_df, wide_band = None, lit(0.0)
    while 2**remaining_bits > max_band_rows and (
        median_bands_df is None
        or median_bands_df.filter(col("weight") > max_band_rows).head()
    ):
        remaining_bits = max(remaining_bits - _BITS_PER_PASS, 0)
        band = shiftright("_rank", remaining_bits).cast("double")
        median_bands_df, wide_band = (
            materialize(refine_bands(median_bands_df, wide_band, band)),
            band,
        )

    # Few prices remain in each median band, so the final pass uses one band per price.
    total = col("_below") + col("weight") + col("_above")
    grouped_prices = refine_bands(median_bands_df, wide_band, col("price")).groupBy(
        *keys
    )
    return grouped_prices.agg(
        F.max(total).alias("priced_count"), avg(BAND).alias("median")
    )


def _find_median_bands(count_dfs: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Return each group's one or two median bands, with the total weight below and above each."""
    weight = col("weight")
    running_window = Window.partitionBy(*keys).orderBy(BAND)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum(weight).over(running_window)
    total = F.sum(weight).over(group_window)
    return (
        reduce(
            DataFrame.unionByName, [df.select(*keys, BAND, weight) for df in count_dfs]
        )
        .groupBy(*keys, BAND)
        .agg(F.sum(weight).alias("weight"))
        .filter(weight > 0)
        .withColumns(
            {"_below": running_total - weight, "_above": total - running_total}
        )
        .filter(F.abs(col("_above") - col("_below")) <= weight)
    )


def _tail_weights(median_bands_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the weights outside the median bands at -inf and +inf, as only their side matters."""
    below = col("_below")
    weight = col("weight")
    above = col("_above")
    # With two median bands, the lower one emits the lower tail and the upper one the upper tail.
    tails = {
        -math.inf: when(below < weight + above, below),
        math.inf: when(above < weight + below, above),
    }
    tail_structs = [
        struct(lit(sentinel).alias(BAND), count.alias("weight"))
        for sentinel, count in tails.items()
    ]
    return median_bands_df.select(*keys, inline(array(*tail_structs)))
