"""Merge change logs into stored tables.

Each table is initialized from the source on the first run. Merges are idempotent, so pass the full
log on every run; use the streaming jobs for batches that arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from georollup.functions.prices import PRICE_TOLERANCE
from georollup.operators.changes import (
    HOTEL_COLUMNS,
    PLACE_COLUMNS,
    is_accepted,
    get_latest_hotel_changes,
    get_latest_place_changes,
    get_upserted_rows,
    with_verdicts,
)
from georollup.operators.hierarchy import build_ancestor_closure
from georollup.plans.inputs import read_closure, read_hotels, read_places
from georollup.plans.price_store import PriceStore
from georollup.scratch import materialize
from georollup.sources.output import Output
from georollup.sources.tables import Source, read_table


def merge_hotel_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each hotel's latest change into the stored ``hotels`` table."""
    initial_hotels = read_hotels(spark, source, "hotel_id")
    table = Output(spark, output).table_starting_as("hotels", initial_hotels)
    changes = materialize(
        get_latest_hotel_changes(read_table(spark, source, "hotel_changes"))
    )
    table.upsert(
        get_upserted_rows(changes, HOTEL_COLUMNS), ["hotel_id"], delete=changes
    )
    return table.read()


def validate_place_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate place changes, quarantining any that would fail the main job or corrupt its results.

    Writes the tables ``accepted_place_changes`` and ``rejected_place_changes``.
    """
    sink = Output(spark, output)
    validated = check_place_changes(read_table(spark, source, "place_changes"), sink)
    accepted = validated.filter(is_accepted()).drop("verdict")
    sink.table("accepted_place_changes").merge(accepted, ["change_id"])
    return validated.select("change_id", "place_id", "verdict", "ancestor_ids")


def check_place_changes(changes: DataFrame, sink: Output) -> DataFrame:
    """Add a validation verdict to each change and merge rejects into ``rejected_place_changes``."""
    validated = materialize(with_verdicts(changes))
    rejected = validated.filter(~is_accepted()).drop("ancestor_ids")
    sink.table("rejected_place_changes").merge(rejected, ["change_id"])
    return validated


def merge_place_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each place's latest accepted change into the stored ``places`` table."""
    sink = Output(spark, output)
    table = sink.table_starting_as("places", read_places(spark, source))
    changes = _load_latest_place_changes(source, sink)
    table.upsert(
        get_upserted_rows(changes, PLACE_COLUMNS), ["place_id"], delete=changes
    )
    return table.read()


def refresh_closure(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored ``closure`` table, adding and removing only changed pairs.

    A place's pairs depend only on its own rows, so other paths are not reparsed.
    """
    sink = Output(spark, output)
    merge_keys = ["place_id", "parent_place_id"]
    table = sink.table_starting_as("closure", read_closure(spark, source))
    changes = _load_latest_place_changes(source, sink)
    old_pairs = (
        table.read()
        .join(changes, "place_id", "left_semi")
        .withColumn("is_new", lit(False))
    )
    new_pairs = build_ancestor_closure(
        get_upserted_rows(changes, PLACE_COLUMNS)
    ).withColumn("is_new", lit(True))
    action = when(bool_and("is_new"), "add").when(~bool_or("is_new"), "remove")
    diff = (
        old_pairs.unionByName(new_pairs)
        .groupBy(*merge_keys)
        .agg(action.alias("action"))
    )
    diff = materialize(diff.filter(col("action").isNotNull()))
    added = diff.filter(col("action") == "add").select(*merge_keys)
    table.upsert(added, merge_keys, delete=diff)
    return diff


def refresh_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge both change logs, then write and return only the place prices that changed."""
    sink = Output(spark, output)
    store = PriceStore(
        sink, read_places(spark, source), read_hotels(spark, source, "hotel_id")
    )
    hotel_changes = materialize(
        get_latest_hotel_changes(read_table(spark, source, "hotel_changes"))
    )
    return store.apply(
        hotel_changes, _load_latest_place_changes(source, sink), PRICE_TOLERANCE
    )


def _load_latest_place_changes(source: Source, sink: Output) -> DataFrame:
    validated = check_place_changes(
        read_table(sink.spark, source, "place_changes"), sink
    )
    return materialize(get_latest_place_changes(validated))
