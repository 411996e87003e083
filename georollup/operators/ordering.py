"""Order-dependent operators that scale to groups of any size.

A window function sorts each group in a single task. Groups too large for that are
range-partitioned, sorted in parallel and combined using one or two rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from georollup.operators.skew import transform_by_group_size
from georollup.scratch import materialize

SortOrder = Sequence[Column | str]


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per group. Uses an aggregation, so it also works on streams."""
    value_struct = struct(*[name for name in df.columns if name not in keys])
    latest = max_by(value_struct, struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def top_k(df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows per group, with a 1-based row number in ``position``.

    Spark also applies this limit before the shuffle, so each task sends at most k rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the sum of ``weight`` over preceding rows (``before``) and the whole group (``total``).

    The sort key must be unique within each group.
    """
    partitioned = _range_partition(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("weight").over(group_window.orderBy("_slice")) - col("weight")
            ).alias("before"),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    running_total = F.sum("weight").over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumn("before", col("before") + running_total - col("weight"))
        .drop("_slice")
    )


def count_smaller(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the count of group rows with a smaller value (``before``) and the group size (``total``).

    ``value_col`` must not contain nulls.
    """

    def rank_small_groups(groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(value_col)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return groups.withColumns(
            {
                "before": rank().over(window).cast("long") - 1,
                "total": count("*").over(unbounded_window),
            }
        )

    def rank_large_groups(groups: DataFrame) -> DataFrame:
        counts = groups.groupBy(*keys, value_col).agg(count("*").alias("weight"))
        totals = materialize(
            with_running_totals(counts, keys, [value_col]).drop("weight")
        )
        return groups.join(totals, [*keys, value_col])

    return transform_by_group_size(
        df, keys, small=rank_small_groups, large=rank_large_groups
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add ``value_col`` lagged by one row as ``previous``; null for the first row of a group.

    The sort key must be unique within each group.
    """

    def lag_small_groups(groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return groups.withColumn("previous", lag(value_col).over(window))

    def lag_large_groups(groups: DataFrame) -> DataFrame:
        partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        lagged = _range_partition(groups, keys, order_by).withColumns(
            {
                "previous": lag(value_col).over(partition_window),
                "_first": lag("_slice").over(partition_window).isNull(),
                "_last": lead("_slice").over(partition_window).isNull(),
            }
        )
        is_first = col("_first")
        is_last = col("_last")
        first_rows = lag_small_groups(lagged.filter(is_first | is_last)).filter(
            is_first
        )
        return (
            lagged.filter(~is_first)
            .unionByName(first_rows)
            .drop("_slice", "_first", "_last")
        )

    return transform_by_group_size(
        df, keys, small=lag_small_groups, large=lag_large_groups
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    # Range bounds are sampled, so materialize the partition ids to keep them stable across reads.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))
