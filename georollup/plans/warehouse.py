"""Maintenance jobs for the warehouse price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from georollup.functions.prices import PRICE_TOLERANCE, prices_match
from georollup.operators.hierarchy import ancestor_ids
from georollup.operators.pricing import PRICE_COLUMN
from georollup.operators.upsert import unmatched_rows, upsert_rows
from georollup.plans.inputs import read_members, read_pricing
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.stored import StoredTable
from georollup.sources.tables import Source, read_table


def warehouse_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the main job and report how its upsert would affect each place in the warehouse."""
    new_prices = read_pricing(spark, source).prices.select(
        "place_id", col(PRICE_COLUMN).alias("new_price"), lit(True).alias("living")
    )
    old_prices = (
        read_table(spark, source, "warehouse_prices")
        .filter(col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(count("*").alias("old_rows"), F.max(PRICE_COLUMN).alias("old_price"))
    )
    action = (
        when(col("living").isNull(), "stale")
        .when(col("old_rows") == 0, "insert")
        .when(col("old_rows") > 1, "collapse")
        .when(prices_match("old_price", "new_price", PRICE_TOLERANCE), "same")
        .when(col("new_price").isNull(), "erase")
        .when(col("old_price").isNull(), "gain")
        .otherwise("change")
    )
    return (
        old_prices.join(new_prices, "place_id", "full")
        .fillna({"old_rows": 0})
        .select(
            "place_id", "old_rows", "old_price", "new_price", action.alias("action")
        )
    )


def uncorrected_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warehouse rows that have no manual price correction."""
    corrections = read_table(spark, source, "price_corrections")
    return unmatched_rows(
        read_table(spark, source, "warehouse_prices"), corrections, ["place_id"]
    )


def preview_price_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run :func:`apply_price_corrections` and return the resulting warehouse rows."""
    corrections = read_table(spark, source, "price_corrections")
    return upsert_rows(
        read_table(spark, source, "warehouse_prices"), corrections, ["place_id"]
    )


def apply_price_corrections(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert manual price corrections into the stored ``warehouse_prices`` table by place."""
    table = _open_price_table(source, Output(spark, output))
    table.upsert(read_table(spark, source, "price_corrections"), ["place_id"])
    return table.read()


def warehouse_cleanup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rewrite the stored ``warehouse_prices`` table with one row per active place.

    Appends create duplicates and upserts never delete retired places. A place with conflicting
    prices gets a null price, since there is no way to tell which is the latest. Affected rows
    are first appended to ``warehouse_removals`` with a reason.
    """
    sink = Output(spark, output)
    table = _open_price_table(source, sink)
    warehouse_prices = table.read()
    is_consistent = F.min(PRICE_COLUMN).eqNullSafe(F.max(PRICE_COLUMN))
    active_places = materialize(
        warehouse_prices.groupBy("place_id")
        .agg(
            count("*").alias("rows"),
            F.min(PRICE_COLUMN).alias("price"),
            is_consistent.alias("agreed"),
        )
        .join(ancestor_ids(read_members(spark, source)), "place_id")
    )
    reason = (
        when(col("place_id").isNull(), "null_id")
        .when(col("rows").isNull(), "retired_place")
        .when(~col("agreed"), "conflicting_prices")
        .when(col("rows") > 1, "repeated_place")
    )
    classified = warehouse_prices.join(active_places, "place_id", "left").select(
        *warehouse_prices.columns, reason.alias("reason")
    )
    sink.table("warehouse_removals").append(classified.dropna(subset="reason"))
    table.replace(
        active_places.select(
            "place_id", when(col("agreed"), col("price")).alias(PRICE_COLUMN)
        )
    )
    return table.read()


def _open_price_table(source: Source, sink: Output) -> StoredTable:
    """Open the target price table, initializing it from the source on the first run."""
    initial_prices = read_table(sink.spark, source, "warehouse_prices")
    return sink.table_starting_as("warehouse_prices", initial_prices)
