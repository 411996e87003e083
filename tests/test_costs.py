"""Check that shuffle volume scales with input size, not with pair count or search depth."""

import numpy as np
import pytest

from georollup.learning import predictions, price_model
from georollup.operators.circles import compute_radius_medians
from georollup.operators.nearest import knn_join
from georollup.plans import evaluation, fills, geography, merges
from georollup.plans.inputs import read_pricing
from georollup.session import BLOCK_ROWS, BROADCAST_ROWS, CIRCLE_ROWS, GROUP_ROWS
from georollup.sources.output import Output
from tests.support import (
    POINT_FIELD,
    assert_rows,
    create_df,
    settings,
    shuffled,
    write_tables,
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def generate_point_cluster(size, stddev):
    return np.random.default_rng(size).normal((48, 2), stddev, (size, 2))


def distances_km(origin, targets):
    lat, lon = np.radians(np.vstack([origin, targets])).T
    vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return (
        2
        * 6371
        * np.arcsin(np.linalg.norm(vectors[:, 1:] - vectors[:, :1], axis=0) / 2)
    )


def create_points_df(spark, points, id_col="id"):
    return create_df(
        spark, enumerate(map(tuple, points)), f"{id_col} int, {POINT_FIELD}"
    )


def test_radius_medians_shuffle_is_linear_for_dense_points(spark):
    centres = generate_point_cluster(5_000, 0.05)
    hotels = generate_point_cluster(20_000, 0.05)
    prices = np.random.default_rng(1).lognormal(4.5, 0.5, len(hotels)).round(2)
    prices_df = create_df(
        spark, zip(map(tuple, hotels), prices), f"{POINT_FIELD}, price double"
    )
    with shuffled(spark) as metrics:
        rows = sorted(
            compute_radius_medians(
                create_points_df(spark, centres), prices_df, ["id"], 10.0
            ).collect()
        )
    for key, count, median in rows[::10]:
        nearby_prices = prices[distances_km(centres[key], hotels) <= 10]
        assert (count, median) == (len(nearby_prices), np.median(nearby_prices))
    assert len(rows) == len(centres) and metrics["rows"] < 10 * (
        len(centres) + len(hotels)
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {BLOCK_ROWS.setting: "40"},
        {GROUP_ROWS.setting: "40", CIRCLE_ROWS.setting: "10"},
    ],
    ids=["cubes", "tiles", "passes"],
)
def test_radius_median_strategies_deduplicate_items_and_apply_exclusions(spark, limits):
    centres = generate_point_cluster(400, 0.03)
    points = generate_point_cluster(4_000, 0.05)
    items = np.arange(len(points)) % 3_900
    prices = np.random.default_rng(2).integers(30, 900, len(points)).astype(float)
    expected, excluded = [], []
    for key, centre in enumerate(centres):
        nearby = np.unique(items[distances_km(centre, points) <= 11 + key % 2]).tolist()
        excluded += [(key, item, prices[item]) for item in nearby[: key % 4]]
        expected.append(
            (key, len(nearby) - key % 4, np.median(prices[nearby[key % 4 :]]))
        )
    rows = zip(items.tolist(), map(tuple, points), prices[items])
    with settings(spark, limits):
        result_df = compute_radius_medians(
            create_points_df(spark, centres).selectExpr("*", "11 + id % 2 AS reach"),
            create_df(spark, rows, f"item int, {POINT_FIELD}, price double"),
            ["id"],
            12,
            once_per="item",
            own_radius="reach",
            without=create_df(spark, excluded, "id int, item int, price double"),
        )
        assert_rows(result_df, expected)


@pytest.fixture(scope="module")
def busy_town(tmp_path_factory):
    """1,500 places within a few kilometres, half of which have two hotels."""
    places = [
        (n, f"/{n}/", *point)
        for n, point in enumerate(generate_point_cluster(1_500, 0.005))
    ]
    prices = np.random.default_rng(3).uniform(30, 300, len(places))
    hotels = [
        (n, n // 2, prices[n], 1 + n % 2, *places[n][2:]) for n in range(len(places))
    ]
    return write_tables(tmp_path_factory.mktemp("town"), places=places, hotels=hotels)


def test_hotel_circle_median_does_not_shuffle_pairs(spark, busy_town):
    with shuffled(spark) as metrics:
        rows = geography.hotel_circle_median(spark, busy_town).collect()
    assert [row.hotel_count for row in rows] == [1_500] * 1_500
    assert metrics["bytes"] < 1_000_000


def test_descendants_are_aggregated_only_for_ancestors_without_coordinates(
    spark, tmp_path
):
    ancestors = [
        (n, "/".join(map(str, range(n + 1))), 10.0 if n else None, 20.0)
        for n in range(20)
    ]
    leaves = [(n, f"{ancestors[-1][1]}/{n}", 10.0, 20.0) for n in range(20, 3_000)]
    source = write_tables(tmp_path, places=ancestors + leaves)
    with shuffled(spark) as metrics:
        result_df = geography.locate_places_from_descendants(spark, source)
        assert_rows(result_df, [(0, 2_999, 10.0, 20.0)])
    assert metrics["rows"] < 12 * 3_000


def test_exact_medians_are_computed_only_for_areas_with_suspected_outliers(spark):
    prices = np.random.default_rng(4).uniform(50, 150, 10_000)
    prices[0] *= 100
    df = create_df(spark, enumerate(prices), "id int, price double")
    df = df.selectExpr("*", "id DIV 1000 AS region", "id DIV 25 AS town")
    with shuffled(spark) as metrics:
        result_df = price_model.with_log_price(df, "price", ["region", "town"])
        expected = np.log([np.median(prices[:25]), *prices[1:]])
        assert_rows(result_df.select("id", "log_price"), enumerate(expected))
    assert metrics["rows"] < len(prices)


def test_area_lookups_are_shared_across_place_types(spark, tmp_path):
    places = [
        (n, f"type {n % 50}", n // 2_500, n // 500, n // 50, 80.0)
        for n in range(10_000)
    ]
    df = create_df(
        spark, places, "id int, type string, a int, b int, c int, label_price double"
    )
    price_model.train_price_model(df, ["type"], ["a", "b", "c"], str(tmp_path))
    with shuffled(spark) as metrics:
        rows = price_model.predict_prices(spark, str(tmp_path), df).collect()
    assert [row.predicted_price for row in rows] == pytest.approx(
        [80] * len(places), rel=1e-5
    )
    assert metrics["rows"] < 3 * len(places)


def rows_shuffled_by_nearest(spark, origins, targets, k):
    join_inputs = create_points_df(spark, origins), create_points_df(
        spark, targets, "other"
    )
    with shuffled(spark) as metrics:
        rows = knn_join(*join_inputs, ["id"], "other", k=k).collect()
    expected = [
        n for origin in origins for n in np.argsort(distances_km(origin, targets))[:k]
    ]
    assert [
        row.other for row in sorted(rows, key=lambda row: (row.id, row.position))
    ] == expected
    return metrics["rows"]


def test_knn_join_with_few_origins_does_not_shuffle_all_targets_per_grid(spark):
    origins = np.vstack([generate_point_cluster(20, 1), (-40, -170)])
    assert (
        rows_shuffled_by_nearest(spark, origins, generate_point_cluster(20_000, 1), k=1)
        < 10 * 20_000
    )


def test_knn_join_with_many_origins_shuffles_in_proportion_to_output(spark):
    assert (
        rows_shuffled_by_nearest(
            spark,
            generate_point_cluster(5_000, 1),
            generate_point_cluster(1_000, 1),
            k=3,
        )
        < 12 * 5_000
    )


def test_lookup_across_all_buckets_does_not_shuffle_table(spark, tmp_path):
    table = Output(spark, str(tmp_path)).table("prices", bucket_by=["id"])
    table.create(spark.range(20_000).selectExpr("id", "1 AS price"))
    table.upsert(spark.range(100).selectExpr("id", "2 AS price"), ["id"])
    with shuffled(spark) as metrics:
        assert_rows(
            table.rows_like(spark.range(200)), [(n, 2 - n // 100) for n in range(200)]
        )
    assert metrics["rows"] < 2_000


def test_refresh_prices_does_not_shuffle_pairs(spark, busy_town):
    with shuffled(spark) as metrics:
        assert_rows(merges.refresh_prices(spark, busy_town), [])
    assert metrics["bytes"] < 1_000_000


def test_radius_sweep_does_not_shuffle_pairs(spark, busy_town):
    with shuffled(spark) as metrics:
        rows = evaluation.radius_sweep(spark, busy_town).collect()
    assert max(rows)[:4] == (25, 750, 0, 750)
    assert metrics["bytes"] < 2_000_000


def assert_hotel_radius_medians(spark, directory, place_ids):
    """Check medians against brute force, with one point per ID entry and each hotel duplicated."""
    points = generate_point_cluster(len(place_ids), 0.03)
    hotel_points = generate_point_cluster(1_500, 0.05).repeat(2, axis=0)
    prices = np.random.default_rng(5).integers(30, 60, 1_500).repeat(2).astype(float)
    places = [
        (key, f"/{key}/", *point) for key, point in zip(place_ids.tolist(), points)
    ]
    hotels = [
        (1, None, price, None, *point) for price, point in zip(prices, hotel_points)
    ]
    source = write_tables(directory, places=places, hotels=hotels)
    expected = []
    for key in set(place_ids.tolist()):
        in_radius = np.any(
            [
                distances_km(point, hotel_points) <= 10
                for point in points[place_ids == key]
            ],
            axis=0,
        )
        expected.append((key, in_radius.sum(), np.median(prices[in_radius])))
    assert_rows(geography.hotel_circle_median(spark, source), expected)


def test_hotel_row_is_counted_once_per_multi_point_place(spark, tmp_path):
    assert_hotel_radius_medians(spark, tmp_path, np.arange(5).repeat([1, 2, 3, 32, 40]))


def test_dense_two_point_places_do_not_shuffle_pairs(spark, tmp_path):
    with settings(spark, {GROUP_ROWS.setting: "3200"}), shuffled(spark) as metrics:
        assert_hotel_radius_medians(spark, tmp_path, np.arange(200).repeat(2))
    assert metrics["rows"] < 200 * 3_000 / 3


def test_broadcast_area_lookups_avoid_shuffle(spark, tmp_path):
    places = [
        (n, n // 1_000, n // 2, n // 20 or None, 50.0 + n % 97) for n in range(5_000)
    ]
    df = create_df(spark, places, "id int, a int, b int, c int, label_price double")
    price_model.train_price_model(
        df.filter("id < 4500"), [], ["a", "b", "c"], str(tmp_path)
    )
    with shuffled(spark) as metrics:
        rows = price_model.predict_prices(spark, str(tmp_path), df).collect()
    assert len(rows) == len(places) and metrics["rows"] < len(places) / 10
    for broadcast_limit in ("1", "1000"):
        with settings(spark, {BROADCAST_ROWS.setting: broadcast_limit}):
            assert_rows(price_model.predict_prices(spark, str(tmp_path), df), rows)


def test_ancestors_of_places_without_hotels_are_not_shuffled(spark, tmp_path):
    places = [(n, f"/0/1/2/3/4/5/6/7/8/9/{n}/") for n in range(10, 3_000)]
    source = write_tables(tmp_path, places=places, hotels=[(1, 10, 80.0)])
    with shuffled(spark) as metrics:
        result_df = read_pricing(spark, source).subtree
        assert_rows(
            result_df, [(n, 80.0, 1) if n <= 10 else (n, None, 0) for n in range(3_000)]
        )
    assert metrics["rows"] < 2 * 3_000


def write_sparsely_priced_places(directory):
    """Write 5,000 places within a few kilometres; the first 20 have one hotel per star rating."""
    places = [
        (n, f"/{n}/", *point)
        for n, point in enumerate(generate_point_cluster(5_000, 0.005))
    ]
    hotels = [
        (n, n, 100.0 * stars + n, stars) for n in range(20) for stars in range(1, 6)
    ]
    return write_tables(directory, places=places, hotels=hotels)


def test_nearest_priced_places_are_shuffled_once(spark, tmp_path):
    with shuffled(spark) as metrics:
        rows = sorted(
            fills.nearest_priced_places(
                spark, write_sparsely_priced_places(tmp_path)
            ).collect()
        )
    priced, unpriced = np.split(generate_point_cluster(5_000, 0.005), [20])
    expected = [
        n for point in unpriced for n in np.argsort(distances_km(point, priced))[:3]
    ]
    assert [row.donor_place_id for row in rows] == expected
    assert all(row.donor_price == 300 + row.donor_place_id for row in rows)
    assert metrics["rows"] < 3 * len(rows)


def test_radius_sweep_counts_unpriced_places_without_join(spark, tmp_path):
    with shuffled(spark) as metrics:
        rows = evaluation.radius_sweep(
            spark, write_sparsely_priced_places(tmp_path)
        ).collect()
    assert max(rows) == (25, 4_980, 0, 20, 5.5)
    assert metrics["rows"] < 7 * 5_000


def test_prices_far_from_every_centre_are_not_shuffled(spark):
    centres = generate_point_cluster(10, 0.05)
    hotels = generate_point_cluster(20_000, 3)
    prices_df = create_points_df(spark, hotels, "price")
    with shuffled(spark) as metrics:
        result_df = compute_radius_medians(
            create_points_df(spark, centres), prices_df, ["id"], 10.0, once_per_row=True
        )
        nearby_prices = [
            np.flatnonzero(distances_km(centre, hotels) <= 10) for centre in centres
        ]
        assert_rows(
            result_df,
            [
                (n, len(prices), np.median(prices))
                for n, prices in enumerate(nearby_prices)
            ],
        )
    assert metrics["rows"] < len(hotels) / 2


def test_features_of_unlabelled_places_are_not_shuffled(spark, tmp_path):
    with shuffled(spark) as metrics:
        result_df = predictions.learn_price_from_location(
            spark, write_sparsely_priced_places(tmp_path)
        )
    labels = [(n, 300.0 + n if n < 20 else None) for n in range(5_000)]
    assert_rows(result_df.select("place_id", "label_price"), labels)
    assert metrics["bytes"] < 30 * 5_000


def test_knn_join_ranks_single_point_origins_without_shuffling_results(spark):
    assert (
        rows_shuffled_by_nearest(
            spark, generate_point_cluster(5_000, 1), generate_point_cluster(100, 1), k=3
        )
        < 3 * 5_000
    )


@pytest.mark.parametrize(
    "limits", [{}, {GROUP_ROWS.setting: "640"}], ids=["cubes", "crowded"]
)
def test_multi_point_centre_excludes_own_price_once(spark, limits):
    points = generate_point_cluster(120, 0.03)
    centre_ids = np.arange(120) % 100
    expected = []
    for key in range(100):
        in_radius = np.any(
            [distances_km(point, points) <= 10 for point in points[centre_ids == key]],
            axis=0,
        )
        neighbour_ids = np.setdiff1d(centre_ids[in_radius], key)
        expected.append((key, len(neighbour_ids), np.median(neighbour_ids)))
    df = create_points_df(spark, points).selectExpr(
        "ifnull(id % 100, 0) AS id", "point"
    )
    df = df.selectExpr("*", "double(id) AS price")
    with settings(spark, limits):
        result_df = compute_radius_medians(
            df, df, ["id"], 10.0, once_per="id", without_own=True
        )
        assert_rows(result_df, expected)
