"""Key-based upserts for DataFrames.

An upsert deletes every target row whose key occurs in the batch and inserts the whole batch.
Unlike SQL's MERGE, it preserves duplicate keys in the batch. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from georollup.scratch import materialize


def check_columns(target: Sequence[str], batch: Sequence[str]) -> None:
    """Raise ValueError if the batch and target column names differ, ignoring order."""
    if sorted(target) != sorted(batch):
        raise ValueError(
            f"the batch has columns {list(batch)}, but the target has {list(target)}"
        )


def check_keys(keys: Sequence[str], **columns_by_table: Sequence[str]) -> None:
    """Raise ValueError unless ``keys`` is a non-empty list of columns present in every table."""
    if isinstance(keys, str) or not keys:
        raise ValueError("the key must be a list of at least one column")
    for table_name, columns in columns_by_table.items():
        missing_keys = [key for key in keys if key not in columns]
        if missing_keys:
            raise ValueError(f"the {table_name} lacks the key columns {missing_keys}")


def unmatched_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows with no matching key in the batch."""
    check_keys(keys, target=target.columns, batch=batch.columns)
    batch_keys = materialize(batch.select(*keys).distinct())
    return target.join(batch_keys, list(keys), "left_anti").select(*target.columns)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of upserting the batch into the target."""
    check_columns(target.columns, batch.columns)
    return unmatched_rows(target, batch, keys).unionByName(batch)
