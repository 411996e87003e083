"""Tests for the spatial operators against brute-force pairwise comparisons."""

import math
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from georollup.operators import cells
from georollup.operators.circles import compute_radius_medians
from georollup.operators.components import connected_components, cluster_by_distance
from georollup.operators.nearest import knn_join
from georollup.operators.skew import block_join
from georollup.operators.spatial import pairs_within, prefilter_by_radius
from georollup.scratch import materialize
from georollup.session import BLOCK_ROWS, CIRCLE_ROWS
from tests.support import POINT_FIELD, assert_rows, distance_km, create_df, settings

TOWNS = [(48.0, 2.0), (0.0, 0.0), (10.0, 180.0), (89.97, 0.0), (-33.0, 350.0)]
CENTRE_SCHEMA = f"id int, {POINT_FIELD}, kind int, weight bigint"
PRICE_SCHEMA = f"donor int, {POINT_FIELD}, kind int, weight bigint, price double"


def generate_clustered_rows(seed, num_ids, num_extra_rows):
    """Generate rows clustered around TOWNS, including shared points and IDs with multiple points."""
    rng, rows = random.Random(seed), {}
    for key in [*range(num_ids), *rng.choices(range(num_ids), k=num_extra_rows)]:
        latitude, longitude = (
            TOWNS[key % 5] if rng.random() < 0.9 else rng.choice(TOWNS)
        )
        stddev = rng.choice([0, 0.01, 0.1, 0.1])
        point = latitude + rng.gauss(0, stddev), longitude + rng.gauss(0, stddev)
        rows[key, point] = (key, point, key % 2, 1 + key % 3)
    return list(rows.values())


@pytest.fixture(scope="module")
def centres():
    return [*generate_clustered_rows(1, 120, 30), (999, (-60.0, -120.0), 0, 1)]


@pytest.fixture(scope="module")
def prices():
    return [
        (*row, [-1.0, 0.0, 80.0, 80.0 + row[0] / 9][row[0] % 4])
        for row in generate_clustered_rows(2, 150, 40)
    ]


def medians_by_key(values_by_key):
    return [
        (key, len(values), median(values))
        for key, values in values_by_key.items()
        if values
    ]


@pytest.mark.parametrize("radius_km", [0.0, 10.0, 3_000.0, 25_000.0])
def test_pairs_within_matches_brute_force(spark, centres, prices, radius_km):
    left_df = create_df(spark, centres, CENTRE_SCHEMA)
    right_df = create_df(spark, prices, PRICE_SCHEMA)
    result_df = pairs_within(left_df, right_df.select("donor", "point"), radius_km)
    all_pairs = [(c[0], p[0], distance_km(c[1], p[1])) for c in centres for p in prices]
    assert_rows(
        result_df.select("id", "donor"),
        [pair[:2] for pair in all_pairs if pair[2] <= radius_km],
    )


def test_radius_is_inclusive_at_float_precision(spark):
    left_df = create_df(spark, [((1.0, 2.0),)], POINT_FIELD)
    right_df = create_df(spark, [((1.05, 2.07),)], POINT_FIELD)
    exact_km = pairs_within(left_df, right_df, 20).first().distance_km
    assert pairs_within(left_df, right_df, exact_km).count() == 1
    assert pairs_within(left_df, right_df, math.nextafter(exact_km, 0)).count() == 0


@pytest.mark.parametrize("radius_km", [-1.0, math.nan])
def test_pairs_within_rejects_invalid_radius(spark, radius_km):
    with pytest.raises(ValueError, match="radius"):
        pairs_within(
            create_df(spark, [], POINT_FIELD),
            create_df(spark, [], POINT_FIELD),
            radius_km,
        )


def test_prefilter_by_radius_keeps_in_range_rows_without_duplicates(
    spark, centres, prices
):
    centres_df = create_df(spark, centres, CENTRE_SCHEMA)
    prices_df = create_df(spark, prices, PRICE_SCHEMA)
    candidates = prefilter_by_radius(centres_df, prices_df, 2).collect()
    in_range = {c for c in centres if any(distance_km(c[1], p[1]) <= 2 for p in prices)}
    assert len(candidates) == len(set(candidates))
    assert in_range <= set(candidates) < set(centres)


def test_radius_medians_count_every_weighted_pair(spark, centres, prices, any_limits):
    prices_by_key = defaultdict(list)
    for key, point, kind, centre_weight in centres:
        for _, donor_point, donor_kind, donor_weight, price in prices:
            if kind == donor_kind and distance_km(point, donor_point) <= 10:
                prices_by_key[key] += [price] * centre_weight * donor_weight
    result_df = compute_radius_medians(
        create_df(spark, centres, CENTRE_SCHEMA),
        create_df(spark, prices, PRICE_SCHEMA),
        ["id"],
        10,
        on=["kind"],
    )
    assert_rows(result_df, medians_by_key(prices_by_key))


def test_radius_medians_deduplicate_donors_and_apply_exclusions(
    spark, centres, prices, any_limits
):
    donors_by_key = defaultdict(dict)
    for key, point, kind, _ in centres:
        for donor, donor_point, *_, price in prices:
            if distance_km(point, donor_point) <= 4 + 8 * kind:
                donors_by_key[key][donor] = price
    exclusions = [
        (key, *donor_prices.popitem())
        for key, donor_prices in donors_by_key.items()
        if key % 3 == 0
    ]
    prices_by_key = {
        key: list(donor_prices.values()) for key, donor_prices in donors_by_key.items()
    }
    result_df = compute_radius_medians(
        create_df(spark, centres, CENTRE_SCHEMA).selectExpr(
            "*", "4 + 8 * kind AS reach"
        ),
        create_df(spark, prices, PRICE_SCHEMA),
        ["id"],
        12,
        once_per="donor",
        own_radius="reach",
        without=create_df(spark, exclusions, "id int, donor int, price double"),
    )
    assert_rows(result_df, medians_by_key(prices_by_key))


def test_radius_medians_on_dense_data_requiring_multiple_passes(spark):
    rng = random.Random(9)
    points = [(rng.uniform(48, 48.2), rng.uniform(2, 2.3)) for _ in range(5_300)]
    centres = list(enumerate(points[:300]))
    prices = [(point, 100 + rng.random() / 1e6) for point in points[300:]]
    prices_by_key = {
        key: [p for other, p in prices if distance_km(point, other) <= 10]
        for key, point in centres
    }
    centres_df = create_df(spark, centres, f"id int, {POINT_FIELD}")
    prices_df = create_df(spark, prices, f"{POINT_FIELD}, price double")
    with settings(spark, {BLOCK_ROWS.setting: "200", CIRCLE_ROWS.setting: "10"}):
        assert_rows(
            compute_radius_medians(centres_df, prices_df, ["id"], 10),
            medians_by_key(prices_by_key),
        )


@pytest.mark.parametrize("k, max_km", [(1, 5.0), (3, math.inf), (200, math.inf)])
def test_knn_join_matches_brute_force(spark, centres, prices, k, max_km):
    min_distances = defaultdict(dict)
    for key, point, *_ in centres:
        for donor, donor_point, *_ in prices:
            min_distances[key][donor] = min(
                min_distances[key].get(donor, math.inf), distance_km(point, donor_point)
            )
    expected = [
        (key, donor, distance, rank)
        for key, distances in min_distances.items()
        for rank, (distance, donor) in enumerate(
            sorted(zip(distances.values(), distances))[:k], 1
        )
        if distance <= max_km
    ]
    origins_df = create_df(spark, centres, CENTRE_SCHEMA)
    targets_df = create_df(spark, prices, PRICE_SCHEMA)
    assert_rows(
        knn_join(origins_df, targets_df, ["id"], "donor", k=k, max_km=max_km), expected
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 440)],
        (7, 7),
        (900, 900),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]
    assert_rows(
        connected_components(create_df(spark, edges, "node bigint, other bigint")),
        expected,
    )


def test_cluster_by_distance_merges_dense_groups_via_single_bridge_point(spark, prices):
    points = [row[:2] for row in prices]
    for group in range(6):
        dense_points = [(40 + 0.0902 * group + 1e-7 * n, 60.0) for n in range(150)]
        bridge_points = [(40 + 0.0902 * group + 0.0003, 60.0)] if group != 2 else []
        points += [
            (1000 * (group + 1) + n, point)
            for n, point in enumerate(dense_points + bridge_points)
        ]
    edges = [
        (a, b)
        for a, p in points
        for b, q in points
        if a < b and distance_km(p, q) <= 10
    ]
    clusters = defaultdict(set)
    for row in cluster_by_distance(
        create_df(spark, points, f"id int, {POINT_FIELD}"), "id", 10
    ).collect():
        clusters[row.cluster].add(row.id)
    assert set(map(frozenset, clusters.values())) == reference_components(
        dict(points), edges
    )


def test_radius_medians_on_dense_data_are_exact_without_comparing_all_pairs(
    spark, monkeypatch
):
    joined_dfs = []

    def spy_block_join(*args):
        joined_dfs.append(block_join(*args))
        return joined_dfs[-1]

    def count_candidate_pairs(num_hotels):
        rng = np.random.default_rng(num_hotels)
        places, hotels = (
            rng.uniform((48, 2), (48.15, 2.22), (n, 2))
            for n in (num_hotels // 100, num_hotels)
        )
        hotel_prices = rng.integers(30, 300, num_hotels).astype(float)
        centres_df = create_df(
            spark, enumerate(map(tuple, places)), f"id int, {POINT_FIELD}"
        )
        prices_df = create_df(
            spark, zip(map(tuple, hotels), hotel_prices), f"{POINT_FIELD}, price double"
        )
        joined_dfs.clear()
        result_df = compute_radius_medians(
            materialize(centres_df), materialize(prices_df), ["id"], 10.0
        )
        nearby_prices = [
            hotel_prices[[distance_km(p, h) <= 10 for h in hotels.tolist()]]
            for p in places[:10]
        ]
        assert_rows(
            result_df.filter("id < 10"),
            [(n, len(p), median(p)) for n, p in enumerate(nearby_prices)],
        )
        return sum(pairs_df.count() for pairs_df in joined_dfs)

    monkeypatch.setattr(cells, "block_join", spy_block_join)
    baseline_pairs = count_candidate_pairs(30_000)
    scaled_pairs = count_candidate_pairs(60_000)
    assert scaled_pairs < 3.5 * baseline_pairs and scaled_pairs < 0.4 * 600 * 60_000
