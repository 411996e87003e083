"""Deduplicate work by choosing one representative for keys that share a location.

Default coordinates can put a large share of a table on one point. Results that depend only on
location are computed once for the representative key and copied to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from georollup.scratch import materialize


def flag_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Add a boolean ``several`` column that is true when the key occurs in multiple rows."""
    duplicate_keys = (
        df.groupBy(key).agg((count("*") > 1).alias("several")).filter("several")
    )
    return df.join(materialize(duplicate_keys), key, "left").fillna({"several": False})


def with_representative_key(
    df: DataFrame,
    keys: Sequence[str],
    location_cols: Sequence[str],
    apart: DataFrame | None = None,
) -> DataFrame:
    """Add ``stand_in``, a struct of the smallest single-row key with the same ``location_cols``.

    Duplicate keys (flagged ``several``) and keys listed in ``apart`` are excluded from grouping.
    They represent themselves and are flagged in the ``apart`` column.
    """
    keys, location_cols, row_key = list(keys), list(location_cols), struct(*keys)
    excluded_keys = (
        df.groupBy(*keys).agg((count("*") > 1).alias("several")).filter("several")
    )
    if apart is not None:
        combined = excluded_keys.unionByName(
            apart.select(*keys, lit(False).alias("several"))
        )
        excluded_keys = combined.groupBy(*keys).agg(F.max("several").alias("several"))
    is_excluded = col("several").isNotNull()
    df = df.join(materialize(excluded_keys), keys, "left").withColumns(
        {"apart": is_excluded, "several": is_excluded & col("several")}
    )
    shared_locations = materialize(
        df.filter(~col("apart"))
        .groupBy(*location_cols)
        .agg(when(count("*") > 1, F.min(row_key)).alias("stand_in"))
        .filter(col("stand_in").isNotNull())
    )
    representative = coalesce(when(~col("apart"), col("stand_in")), row_key)
    return df.join(shared_locations, location_cols, "left").withColumn(
        "stand_in", representative
    )
