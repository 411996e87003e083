"""Utilities for detecting skewed keys and processing them separately in joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from georollup.scratch import materialize
from georollup.session import BLOCK_ROWS, BROADCAST_ROWS, GROUP_ROWS

Transform = Callable[[DataFrame], DataFrame]

_BLOCK_KEYS = ["_left_block", "_right_block"]
#: Maximum number of block pairs, or equivalent work, that may be coalesced into one task.
_BLOCK_PAIRS_PER_TASK = 4
_BATCHES_PER_TASK = 8
_MIN_ROWS_PER_TASK = 5_000
_COUNTING_BUCKETS = 2_048


class SkewedKeys:
    """Keys whose measured ``size`` exceeds a skew threshold."""

    def __init__(self, key_sizes: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        key_sizes = materialize(key_sizes)
        key_count, total_size = key_sizes.agg(count("*"), F.sum("size")).first()
        broadcast_limit = BROADCAST_ROWS.of(key_sizes.sparkSession)
        if key_count <= broadcast_limit:
            self._lookups = [broadcast(key_sizes.drop("size"))]
        else:
            # Fewer than `broadcast_limit` keys can exceed this share, so they are safe to
            # broadcast. The remaining keys are balanced enough for a shuffle join.
            is_hot_key = col("size") > total_size / broadcast_limit
            self._lookups = [
                broadcast(key_sizes.where(is_hot_key).drop("size")),
                key_sizes.where(~is_hot_key).drop("size"),
            ]

    @classmethod
    def among(
        cls, key_sizes: DataFrame, keys: Sequence[str], threshold: int
    ) -> SkewedKeys | None:
        """Return the keys whose ``size`` exceeds ``threshold``, or None if there are none."""
        skewed_sizes = key_sizes.where(col("size") > threshold)
        return None if skewed_sizes.isEmpty() else cls(skewed_sizes, keys)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], **extra_cols: Column
    ) -> SkewedKeys | None:
        """Return the keys with more than ``GROUP_ROWS`` rows, or None if no skew is detected.

        ``extra_cols`` defines additional lookup columns derived from each key's ``size``.
        """
        # Count by hash bucket first to keep the shuffle small regardless of key cardinality.
        bucket = pmod(xxhash64(*keys), _COUNTING_BUCKETS)
        threshold = GROUP_ROWS.of(df.sparkSession)
        counts = (
            df.groupBy(bucket.alias("bucket")).count().where(col("count") > threshold)
        )
        if not (hot_buckets := [row.bucket for row in counts.collect()]):
            return None
        sizes = (
            df.where(bucket.isin(hot_buckets))
            .groupBy(*keys)
            .agg(count("*").alias("size"))
        )
        return cls(sizes.where(col("size") > threshold).withColumns(extra_cols), keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into skewed rows, with any extra lookup columns, and non-skewed rows."""
        skewed_dfs = []
        for lookup in self._lookups:
            skewed_dfs.append(df.join(lookup, self._keys))
            df = df.join(lookup, self._keys, "left_anti")
        return reduce(DataFrame.unionByName, skewed_dfs), df

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the extra lookup columns to ``df``, with nulls for non-skewed keys."""
        skewed_df, non_skewed_df = self.split(df)
        return skewed_df.unionByName(non_skewed_df, allowMissingColumns=True)


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Choose a partition count that bounds rows per task and uses all cores when worthwhile."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows / GROUP_ROWS.of(spark)
    )
    # With a single partition, Spark would gather all rows instead of hash partitioning by key.
    return max(2, math.ceil(min(num_partitions, num_rows / _MIN_ROWS_PER_TASK)))


def cogroup_in_batches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_rows: float,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    *,
    key_by_key: bool = False,
    deal_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Cogroup two DataFrames and apply ``func`` to batches of keys.

    ``num_rows`` is the estimated input row count. The caller must ensure that each key's rows fit
    in one task. ``deal_by`` holds optional partitioning expressions determined by the keys. Rows
    with equal values for them share a batch, so they must also fit in one task.
    """
    num_tasks = estimate_num_partitions(left.sparkSession, num_rows)
    schema = schema.toNullable()
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_casts = {key.name: col(key.name).cast(key.dataType) for key in key_schema}
    sides = [side.withColumns(key_casts) for side in (left, right)]
    arrow_schema = to_arrow_schema(schema)
    if not key_by_key:
        batch_id = pmod(xxhash64(*deal_by or keys), num_tasks * _BATCHES_PER_TASK)
        sides, keys = [side.withColumn("_batch", batch_id) for side in sides], [
            "_batch"
        ]

    def process_batch(table: pa.Table, other: pa.Table) -> pa.Table:
        if not len(table):
            return arrow_schema.empty_table()
        return func(table, other).select(arrow_schema.names).cast(arrow_schema)

    left_grouped, right_grouped = (
        side.repartition(num_tasks, *keys).groupBy(*keys) for side in sides
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_batch, schema)


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key unless a key is skewed, so that downstream steps reuse one shuffle."""
    return df if SkewedKeys.of(df, keys) else df.repartition(*keys)


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], *, small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large`` to skewed groups."""
    df = materialize(df)
    skewed_keys = SkewedKeys.of(df, keys)
    if skewed_keys is None:
        return small(df)
    large_groups, small_groups = skewed_keys.split(df)
    return small(small_groups).unionByName(large(large_groups))


def salted_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join to a lookup table with few rows per key, handling skewed and null join keys.

    Skewed keys are salted, and their lookup rows are replicated for each salt value.
    ``df`` is read more than once, so it should be materialized or cheap to compute.
    """
    keys = list(keys)
    threshold = GROUP_ROWS.of(df.sparkSession)
    num_salts = col("_piece")
    skewed_keys = SkewedKeys.of(df, keys, _piece=ceil(col("size") / threshold))
    if skewed_keys is None:
        return df.join(lookup_df, keys, "left")
    has_null_key = reduce(or_, map(isnull, keys))
    skewed_df, non_skewed_df = skewed_keys.split(df.where(~has_null_key))
    salted_df = skewed_df.withColumn("_piece", pmod(xxhash64(*df.columns), num_salts))
    salt_values = explode(sequence(lit(0), num_salts - 1))
    replicated_lookup = skewed_keys.split(lookup_df)[0].withColumn(
        "_piece", salt_values
    )
    return (
        non_skewed_df.join(lookup_df, keys, "left")
        .unionByName(
            salted_df.join(replicated_lookup, [*keys, "_piece"], "left").drop("_piece")
        )
        .unionByName(df.where(has_null_key), allowMissingColumns=True)
    )


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``left`` rows with a key in ``right``, without shuffling ``left``.

    Each key in ``right`` sets one bit in a Bloom filter of bounded size, which is broadcast.
    """
    return _bloom_filter_join(left, right, keys, "left_semi")


def bloom_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows that :func:`bloom_semi_join` filters out."""
    return _bloom_filter_join(left, right, keys, "left_anti")


def _bloom_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    schema = left.schema.toNullable()
    key_hash = xxhash64(*[col(key).try_cast(schema[key].dataType) for key in keys])
    word_index = pmod(shiftright(key_hash, 6), BROADCAST_ROWS.of(left.sparkSession))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return left.join(broadcast(bloom_filter), is_set, how)


def join_with_parallelism(
    left: DataFrame, right: DataFrame, keys: list[str], num_pairs: float
) -> DataFrame:
    """Inner join, forcing full parallelism for a large estimated ``num_pairs`` at any input size."""
    spark = left.sparkSession
    if num_pairs > _BLOCK_PAIRS_PER_TASK * BLOCK_ROWS.of(spark) ** 2:
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        left = left.repartition(num_tasks, *keys)
        right = right.repartition(num_tasks, *keys)
    return left.join(right.hint("merge"), keys)


def join_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and the estimated join cost (``size``) for each key."""
    one, zero = lit(1), lit(0)
    tagged_keys = left.select(
        *keys, one.alias("_left"), zero.alias("_right")
    ).unionByName(right.select(*keys, zero.alias("_left"), one.alias("_right")))
    left_rows = F.sum("_left")
    right_rows = F.sum("_right")
    return tagged_keys.groupBy(*keys).agg(
        left_rows.alias("left_rows"),
        right_rows.alias("right_rows"),
        ((left_rows + 1.0) * (right_rows + 1.0)).alias("size"),
    )


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Adaptive query execution splits partitions by byte size, but the cost of such a key is the
    product of its row counts. Both sides of a skewed key are therefore split into blocks, and
    each block pair becomes a separate join key. Aggregate duplicate rows beforehand, since they
    hash to the same block. Neither side is ever broadcast.
    """
    keys = list(keys)
    block_rows = BLOCK_ROWS.of(left.sparkSession)
    sizes = join_sizes(left, right, keys).select(
        *keys,
        "size",
        (floor(col("left_rows") / block_rows) + 1).alias("_left_block"),
        (floor(col("right_rows") / block_rows) + 1).alias("_right_block"),
    )
    is_skewed = col("size") > block_rows**2
    num_skewed, num_pairs = sizes.agg(
        count_if(is_skewed), F.sum(when(~is_skewed, col("size")))
    ).first()
    if not num_skewed:
        return join_with_parallelism(left, right, keys, num_pairs or 0)

    skewed_keys = SkewedKeys(sizes.where(is_skewed), keys)
    skewed_left, left = skewed_keys.split(left)
    skewed_right, right = skewed_keys.split(right)
    left_blocks = _assign_blocks(
        skewed_left, keys, own="_left_block", other="_right_block"
    )
    right_blocks = _assign_blocks(
        skewed_right, keys, own="_right_block", other="_left_block"
    )
    joined_blocks = left_blocks.join(
        right_blocks.hint("merge"), keys + _BLOCK_KEYS
    ).drop(*_BLOCK_KEYS)
    return join_with_parallelism(left, right, keys, num_pairs or 0).unionByName(
        joined_blocks
    )


def _assign_blocks(df: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
    """Hash each row to one ``own`` block and replicate it for every ``other`` block.

    Both columns hold block counts on input and block ids on output.
    """
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(own, pmod(xxhash64(*df.columns), col(own)))
        .withColumn(other, explode(sequence(lit(0), col(other) - 1)))
        .repartition(num_tasks, *keys, *_BLOCK_KEYS)
    )
