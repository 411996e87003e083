"""Skew-aware lookup join for attaching per-key values to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when, xxhash64

from georollup.scratch import materialize
from georollup.session import BROADCAST_ROWS


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, salt: Column, width: Column | int = 1
) -> DataFrame:
    """Left join the ``value`` column of ``lookup_df`` to ``df`` on ``key``.

    ``lookup_df`` must have one row per key, with the key's frequency in ``df`` as ``occurrences``.
    Only rare keys may be omitted. It is broadcast in full if it fits the broadcast limit, counting
    each entry as ``width`` rows. Otherwise only the hot keys are broadcast, and their rows are
    spread across partitions by ``salt`` while the remaining rows are shuffled by key.
    """
    lookup_df = materialize(lookup_df)
    lookup_size, total_occurrences = lookup_df.agg(
        F.sum(lit(width)), F.sum("occurrences")
    ).first()
    broadcast_limit = BROADCAST_ROWS.of(lookup_df.sparkSession)
    if (lookup_size or 0) <= broadcast_limit:
        return df.join(broadcast(lookup_df.select("key", "value")), "key", "left")

    # This threshold keeps the total width of the hot entries below the broadcast limit.
    is_hot = col("occurrences") > lit(width) * (total_occurrences / broadcast_limit)
    hot_df = lookup_df.filter(is_hot).select("key", struct("value").alias("_hot"))
    # Use a hash here: a literal would be constant-folded, dropping the salt from the join key.
    key_hash = xxhash64("key")
    cold_df = lookup_df.filter(~is_hot).select("key", "value", key_hash.alias("_salt"))
    return (
        df.join(broadcast(hot_df), "key", "left")
        .withColumn(
            "_salt", when(col("_hot").isNull(), key_hash).otherwise(xxhash64(salt))
        )
        .join(cold_df, ["key", "_salt"], "left")
        .withColumn("value", coalesce("_hot.value", "value"))
        .drop("_hot", "_salt")
    )
