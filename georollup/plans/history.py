"""Reconstruct historical prices from the hotel change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from georollup.functions.prices import nullify_placeholder
from georollup.operators.changes import is_delete, get_latest_hotel_changes
from georollup.operators.hierarchy import compute_subtree_quantiles
from georollup.operators.ordering import with_previous
from georollup.plans.inputs import read_members, read_hotels
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table


def hotel_price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each hotel's place and price to ``hotel_price_history``.

    No-op changes do not start a new validity period, and a delete only closes the current one.
    """
    changes = get_latest_hotel_changes(
        read_table(spark, source, "hotel_changes"), by=["changed_at"]
    )
    state = when(~is_delete(), struct("place_id", "nightly_price")).alias("state")
    states = with_previous(
        changes.select("hotel_id", "changed_at", state),
        ["hotel_id"],
        ["changed_at"],
        "state",
    )
    transitions = states.filter(~col("state").eqNullSafe(col("previous"))).drop(
        "previous"
    )
    periods = (
        with_previous(transitions, ["hotel_id"], [desc("changed_at")], "changed_at")
        .filter(col("state").isNotNull())
        .select(
            "hotel_id",
            col("changed_at").alias("valid_from"),
            col("previous").alias("valid_to"),
            "state.*",
        )
    )
    return Output(spark, output).publish("hotel_price_history", periods)


def weekly_price_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    weeks: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill each place's subtree price as of the end of every week with a hotel change.

    The ``weekly_prices`` table is partitioned by week. Pass week start dates (Mondays) as ``weeks``
    to recompute and overwrite only those partitions.
    """
    changes = read_table(spark, source, "hotel_changes")
    changes = changes.withColumn("since", trunc(to_date("changed_at"), "week"))
    weekly_changes = materialize(get_latest_hotel_changes(changes, by=["since"]))
    if weeks is None:
        # Safe to collect: there is at most one row per calendar week.
        weeks = [
            row.since for row in weekly_changes.select("since").distinct().collect()
        ]
    if any(week.weekday() for week in weeks):
        raise ValueError("weeks are named by their Monday")
    exploded_weeks = explode(lit(sorted(set(weeks))).cast("array<date>")).alias(
        "week_start"
    )

    week = col("week_start")
    snapshots = (
        materialize(
            _price_intervals(read_hotels(spark, source, "hotel_id"), weekly_changes)
        )
        .select("*", exploded_weeks)
        .filter(col("since").isNull() | (col("since") <= week))
        .filter(col("until").isNull() | (week < col("until")))
    )
    medians = compute_subtree_quantiles(
        snapshots, read_members(spark, source), by=["week_start"]
    )
    price = nullify_placeholder("median").alias("subtree_price")
    table = Output(spark, output).table("weekly_prices", partition_by=["week_start"])
    table.merge(
        medians.select("week_start", "place_id", "priced_count", price),
        ["week_start"],
        delete=spark.range(1).select(exploded_weeks),
    )
    return table.read()


def _price_intervals(hotels: DataFrame, weekly_changes: DataFrame) -> DataFrame:
    """Count hotels per place, price and week interval ``[since, until)``; null means unbounded."""
    first_changes = materialize(
        weekly_changes.groupBy("hotel_id").agg(F.min("since").alias("until"))
    )
    initial_intervals = hotels.join(first_changes, "hotel_id", "left")
    # Window partitions stay small: a hotel has at most one row per week, however often it changes.
    next_change_week = lead("since").over(
        Window.partitionBy("hotel_id").orderBy("since")
    )
    change_intervals = weekly_changes.withColumn("until", next_change_week).filter(
        ~is_delete()
    )
    return (
        initial_intervals.unionByName(change_intervals, allowMissingColumns=True)
        .dropna(subset=["place_id", "nightly_price"])
        .groupBy("place_id", col("nightly_price").alias("price"), "since", "until")
        .agg(count("*").alias("weight"))
    )
