"""Operators for the hotel and place change logs and the supplier quote feed.

Rows in a feed with the same id are duplicate deliveries of a single event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from georollup.functions.geo import is_out_of_range
from georollup.functions.paths import ancestor_chain, try_path_ids
from georollup.functions.prices import quote_price
from georollup.operators.ordering import latest_per_group

#: Changes are applied in this order, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")

HOTEL_COLUMNS = ("hotel_id", "place_id", "nightly_price")
PLACE_COLUMNS = ("place_id", "navigation_path", "latitude", "longitude")
QUOTE_PRICE_COLUMNS = ("price_text", "price_decimal", "price_float")


def is_delete() -> Column:
    return col("op") == "delete"


def is_accepted() -> Column:
    return col("verdict") == "ok"


def get_latest_hotel_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per hotel, optionally also grouped by the ``by`` columns."""
    columns = dict.fromkeys([*HOTEL_COLUMNS, "op", *CHANGE_ORDER, *by])
    return latest_per_group(changes.select(*columns), ["hotel_id", *by], CHANGE_ORDER)


def with_verdicts(place_changes: DataFrame) -> DataFrame:
    """Deduplicate and validate changes, adding ``verdict`` and, for valid upserts, ``ancestor_ids``."""
    chain = ancestor_chain(col("_ids"), col("place_id"))
    verdict = (
        when(col("place_id").isNull(), "null_id")
        .when(is_delete(), "ok")
        .when(col("navigation_path").isNull(), "null_path")
        .when(col("_ids").isNull(), "bad_segment")
        .when(chain.isNull(), "own_id_missing")
        .when(is_out_of_range(), "bad_coordinates")
        .otherwise("ok")
    )
    return (
        place_changes.distinct()
        .withColumn("_ids", try_path_ids(col("navigation_path")))
        .withColumn("verdict", verdict)
        .withColumn("ancestor_ids", when(is_accepted() & ~is_delete(), chain))
        .drop("_ids")
    )


def get_latest_place_changes(validated_changes: DataFrame) -> DataFrame:
    """Return the latest accepted change per place; rejected changes never supersede it."""
    accepted = validated_changes.filter(is_accepted()).select(
        *PLACE_COLUMNS, "op", *CHANGE_ORDER
    )
    return latest_per_group(accepted, ["place_id"], CHANGE_ORDER)


def get_upserted_rows(latest_changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows inserted or updated by the given changes."""
    return latest_changes.filter(~is_delete()).select(*columns)


def apply_changes(target: DataFrame, latest_changes: DataFrame, key: str) -> DataFrame:
    """Apply the latest change per key, upserting or deleting all rows with that key."""
    unchanged = target.join(latest_changes, key, "left_anti")
    return unchanged.unionByName(get_upserted_rows(latest_changes, target.columns))


def deduplicate_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return distinct quotes with ``quote_id``, ``columns`` and ``price`` (null if unparseable)."""
    deduplicated = quotes.select("quote_id", *columns, *QUOTE_PRICE_COLUMNS).distinct()
    return deduplicated.select("quote_id", *columns, quote_price().alias("price"))
