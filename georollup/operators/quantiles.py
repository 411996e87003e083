"""Exact medians and quantiles of weighted prices, for groups of any size.

The input has the key columns, a nullable ``price`` and an optional ``weight`` giving the row's
frequency. The result has the keys, the total weight of all rows (``row_count``) and of rows with
a non-null price (``priced_count``), and one column per quantile.
Quantile q lies at position q * (n - 1) among the sorted prices, interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    percentile,
    size,
    sort_array,
    when,
)

from georollup.operators.ordering import with_running_totals
from georollup.operators.skew import transform_by_group_size
from georollup.scratch import materialize

QuantileFractions = Mapping[str, float]

MEDIAN: QuantileFractions = {"median": 0.5}


def weight_column(rows: DataFrame) -> Column:
    """Return the ``weight`` column, defaulting to 1 if the DataFrame has none."""
    return (
        (col("weight") if "weight" in rows.columns else lit(1))
        .cast("long")
        .alias("weight")
    )


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], fractions: QuantileFractions = MEDIAN
) -> DataFrame:
    """Compute quantiles per group without shuffling a large group to a single task."""
    return transform_by_group_size(
        rows.select(*keys, "price", weight_column(rows)),
        keys,
        small=partial(_small_group_quantiles, keys=keys, fractions=fractions),
        large=partial(large_group_quantiles, keys=keys, fractions=fractions),
    )


def compute_global_median(rows: DataFrame) -> DataFrame:
    """Return a single row with the ``priced_count`` and ``median`` of the whole DataFrame."""
    global_quantiles = compute_exact_quantiles(
        rows.withColumn("_group", lit(0)), ["_group"]
    )
    return global_quantiles.agg(
        coalesce(F.max("priced_count"), lit(0)).alias("priced_count"),
        F.max("median").alias("median"),
    )


def compute_array_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    collect_expr: Column,
    fractions: QuantileFractions = MEDIAN,
) -> DataFrame:
    """Compute ``priced_count`` and quantiles from the price array aggregated by ``collect_expr``.

    This is the fastest method, but the caller must check that each group fits in a single task.
    """
    sorted_prices = sort_array(collect_expr).alias("prices")
    count = size("prices").cast("long")

    def quantile(fraction: float) -> Column:
        position = (count - 1) * float(fraction)
        lower, upper = floor(position), ceil(position)
        bounds = [get("prices", rank.cast("int")) for rank in (lower, upper)]
        return _interpolate(*bounds, position - lower)

    quantiles = [quantile(fraction).alias(name) for name, fraction in fractions.items()]
    return (
        rows.groupBy(*keys)
        .agg(sorted_prices)
        .select(*keys, count.alias("priced_count"), *quantiles)
    )


def large_group_quantiles(
    rows: DataFrame, keys: Sequence[str], fractions: QuantileFractions
) -> DataFrame:
    """Compute quantiles from each group's price histogram, ranked across range partitions."""
    histogram = materialize(
        rows.groupBy(*keys, "price").agg(F.sum("weight").alias("weight"))
    )
    ranked = with_running_totals(
        histogram.filter(col("price").isNotNull()), keys, ["price"]
    )
    quantiles = ranked.groupBy(*keys).agg(
        *[
            _quantile_from_ranks(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )
    return (
        histogram.groupBy(*keys)
        .agg(*_count_aggregates())
        .join(quantiles, list(keys), "left")
    )


def _small_group_quantiles(
    rows: DataFrame, keys: Sequence[str], fractions: QuantileFractions
) -> DataFrame:
    quantiles = percentile("price", list(fractions.values()), col("weight"))
    return rows.groupBy(*keys).agg(
        *_count_aggregates(),
        *[quantiles[index].alias(name) for index, name in enumerate(fractions)],
    )


def _count_aggregates() -> list[Column]:
    priced_weight = when(col("price").isNotNull(), col("weight")).otherwise(0)
    return [
        F.sum("weight").alias("row_count"),
        F.sum(priced_weight).alias("priced_count"),
    ]


def _quantile_from_ranks(fraction: float) -> Column:
    position = (col("total") - 1) * float(fraction)
    lower, upper = floor(position), ceil(position)
    return _interpolate(
        _price_at_rank(lower), _price_at_rank(upper), F.max(position - lower)
    )


def _interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def _price_at_rank(rank: Column) -> Column:
    contains_rank = (col("before") <= rank) & (rank < col("before") + col("weight"))
    return F.max(when(contains_rank, col("price")))
