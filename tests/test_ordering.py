"""Compare quantile, rank and lag operators with plain Python reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from georollup.operators.ordering import (
    count_smaller,
    latest_per_group,
    top_k,
    with_previous,
)
from georollup.operators.quantiles import compute_exact_quantiles, compute_global_median
from georollup.operators.skew import block_join
from tests.support import assert_rows, create_df

SCHEMA = "key int, price double, weight bigint"


@pytest.fixture(scope="module")
def skewed():
    """Rows with one hot key, one key with a constant price, and many small groups."""
    rng = random.Random(3)
    rows = [
        (0, rng.choice([100 + rng.random() / 1e6, 5.0, -1.0]), 1) for _ in range(300)
    ]
    rows += [(1, 7.0, 2)] * 20
    return rows + [
        (rng.randrange(2, 30), rng.randrange(-3, 9) / 2, 3) for _ in range(120)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def test_medians_of_odd_even_and_all_null_groups(spark):
    groups = {1: [22, 35, 31], 2: [22, 35, 31, 12], 3: [None, None]}
    df = create_df(
        spark, [(k, p) for k in groups for p in groups[k]], "key int, price double"
    )
    assert_rows(
        compute_exact_quantiles(df, ["key"]),
        [(1, 3, 3, 31), (2, 4, 4, 26.5), (3, 2, 0, None)],
    )


def test_weighted_quantiles(spark, skewed, any_limits):
    rows = [*skewed, (0, None, 4), *[(99, None, 1)] * 10]
    probabilities = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    expected = []
    for key, group in group_by_key(rows).items():
        prices = [
            price for price, weight in group if price is not None for _ in range(weight)
        ]
        quantiles = (
            np.quantile(prices, list(probabilities.values())) if prices else [None] * 4
        )
        expected.append(
            (key, sum(weight for _, weight in group), len(prices), *quantiles)
        )
    assert_rows(
        compute_exact_quantiles(create_df(spark, rows, SCHEMA), ["key"], probabilities),
        expected,
    )


def test_global_median_always_returns_one_row(spark):
    assert_rows(compute_global_median(create_df(spark, [], SCHEMA)), [(0, None)])
    assert_rows(
        compute_global_median(create_df(spark, [(1, 1, 3), (2, 9, 1)], SCHEMA)),
        [(4, 1)],
    )


def test_count_smaller(spark, skewed, any_limits):
    groups = group_by_key(skewed)
    expected = [
        (key, price, sum(other < price for other, _ in groups[key]), len(groups[key]))
        for key, price, _ in skewed
    ]
    result_df = count_smaller(create_df(spark, skewed, SCHEMA), ["key"], "price")
    assert_rows(result_df.select("key", "price", "before", "total"), expected)


def test_with_previous(spark, skewed, any_limits):
    rows = [
        (key, n, None if price == 5 else price)
        for n, (key, price, _) in enumerate(skewed)
    ]
    expected = [
        (step, previous)
        for group in group_by_key(rows).values()
        for (step, _), (_, previous) in zip(group, [(None, None), *group])
    ]
    df = create_df(spark, reversed(rows), "key int, step int, price double")
    lagged_df = with_previous(df, ["key"], ["step"], "price")
    assert_rows(lagged_df.select("step", "previous"), expected)


def test_latest_and_top_k_break_ties_by_next_column(spark):
    df = create_df(spark, [(1, 5, 1), (1, 5, 2), (1, 4, 3), (2, 0, 4)], SCHEMA)
    assert_rows(
        latest_per_group(df, ["key"], ["price", "weight"]), [(1, 5, 2), (2, 0, 4)]
    )
    top_df = top_k(df, ["key"], [desc("price"), "weight"], 2)
    assert_rows(top_df, [(1, 5, 1, 1), (1, 5, 2, 2), (2, 0, 4, 1)])


def test_block_join_distributes_hot_key_and_preserves_all_matches(spark, tight_limits):
    left = [(0, n) for n in range(60)] + [(1, 0), (1, 0), (2, 0), (None, 0)]
    right = (
        [(0, n) for n in range(40)] + [(1, 7), (None, 0)] + [(3, n) for n in range(30)]
    )
    joined_df = block_join(
        create_df(spark, left, "key int, a int"),
        create_df(spark, right, "key int, b int"),
        ["key"],
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key is not None
    ]
    assert_rows(joined_df, expected)
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < len(expected) / 3
