"""Jobs that process supplier rate quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from georollup.functions.prices import (
    quote_price,
    quote_price_source,
    nullify_placeholder,
)
from georollup.operators.changes import QUOTE_PRICE_COLUMNS
from georollup.operators.hierarchy import compute_subtree_quantiles
from georollup.operators.ordering import latest_per_group
from georollup.plans.inputs import read_members
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table


def price_to_double(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each quote's price from a string, decimal or 32-bit float to a double."""
    quotes = read_table(spark, source, "rate_quotes", "quote_id", *QUOTE_PRICE_COLUMNS)
    return quotes.select(
        "quote_id", quote_price_source().alias("source"), quote_price().alias("price")
    ).distinct()


def monthly_place_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute seasonal prices as the median of the latest quotes per subtree and stay month.

    Upserts into ``monthly_place_prices`` by place and month, and deletes rows that no longer
    have a quote.
    """
    dedup_keys = ["hotel_id", "stay_date"]
    order_cols = ["quoted_at", "quote_id"]
    quotes = (
        read_table(
            spark,
            source,
            "rate_quotes",
            *dedup_keys,
            *order_cols,
            "place_id",
            *QUOTE_PRICE_COLUMNS,
        )
        .select(*dedup_keys, *order_cols, "place_id", quote_price().alias("price"))
        .dropna(subset=[*dedup_keys, "price"])
    )
    latest_quotes = latest_per_group(quotes, dedup_keys, order_cols).withColumn(
        "stay_month", trunc("stay_date", "month")
    )
    prices = compute_subtree_quantiles(
        latest_quotes, read_members(spark, source), by=["stay_month"]
    ).select(
        "place_id",
        "stay_month",
        col("priced_count").alias("quote_count"),
        nullify_placeholder("median").alias("median_price"),
    )
    upsert_keys = ["place_id", "stay_month"]
    return Output(spark, output).publish_by_key(
        "monthly_place_prices", prices, upsert_keys
    )
