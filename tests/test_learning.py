import math
import random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from georollup.learning import predictions
from georollup.learning.segments import learn_price_segments
from georollup.learning.zones import assign_zones, fit_zones, learn_price_zones
from georollup.plans.shared_sql import SUBTREE
from georollup.sources.stored import StoredTable
from georollup.sources.tables import read_table
from tests.odd_rows import EDGE_CASE_ROWS, PLACES
from tests.support import POINT_FIELD, assert_rows, create_df, sql_rows, write_tables

PLACE_LABELS = f"""WITH {SUBTREE} SELECT DISTINCT place_id, CASE WHEN price > 0 THEN price END
    FROM places LEFT JOIN subtree USING (place_id) WHERE place_id IS NOT NULL"""
HOTEL_LABELS = """SELECT hotel_id, min(nightly_price) FILTER (nightly_price > 0)
    FROM hotels WHERE hotel_id IS NOT NULL GROUP BY 1"""


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learning"), base=data_dir / "sf0.01", **EDGE_CASE_ROWS
    )


def mean_absolute_log_error(pairs):
    return mean(abs(math.log(predicted / actual)) for predicted, actual in pairs)


@pytest.mark.parametrize(
    "job, labels, share_of_baseline",
    [
        (predictions.learn_price_from_attributes, PLACE_LABELS, 1.0),
        (predictions.learn_price_from_location, PLACE_LABELS, 0.8),
        (predictions.learn_missing_hotel_prices, HOTEL_LABELS, 0.7),
    ],
    ids=["attributes", "location", "hotels"],
)
def test_models_outperform_median_baseline(
    spark, source, tmp_path, job, labels, share_of_baseline
):
    result_df = job(spark, source, str(tmp_path))
    expected_splits = [
        (key, "unlabelled" if label is None else "train" if key % 5 else "test", label)
        for key, label in sql_rows(source, labels)
    ]
    assert_rows(result_df.drop("predicted_price"), expected_splits)

    rows = result_df.collect()
    assert all(0 < row.predicted_price < math.inf for row in rows)
    test_rows = [row for row in rows if row.role == "test"]
    train_median = median(row.label_price for row in rows if row.role == "train")
    error = mean_absolute_log_error(
        (row.predicted_price, row.label_price) for row in test_rows
    )
    baseline_error = mean_absolute_log_error(
        (train_median, row.label_price) for row in test_rows
    )
    assert len(test_rows) >= 200 and error < share_of_baseline * baseline_error
    report = StoredTable(spark, tmp_path / "model_errors").read().first()
    assert report[:3] == pytest.approx(
        (len(test_rows), error, baseline_error), rel=1e-3
    )


def test_held_out_prices_do_not_leak_into_training(spark, sample):
    tables = {name: read_table(spark, sample, name) for name in ("places", "hotels")}
    before_df = predictions.learn_missing_hotel_prices(spark, tables)
    perturbed_price = F.col("nightly_price") * when(
        F.col("hotel_id") % 5 == 0, 17
    ).otherwise(1)
    tables["hotels"] = (
        tables["hotels"].withColumn("nightly_price", perturbed_price).repartition(3)
    )
    after_df = predictions.learn_missing_hotel_prices(spark, tables)
    assert_rows(after_df.drop("label_price"), before_df.drop("label_price").collect())


@pytest.mark.parametrize("hotels, price", [([], 1.0), ([(1, -41, 80.0)], 80.0)])
def test_predicts_constant_price_with_empty_or_minimal_training_data(
    spark, tmp_path, hotels, price
):
    source = write_tables(tmp_path, places=PLACES, hotels=hotels)
    rows = predictions.learn_price_from_location(spark, source).collect()
    assert rows and all(
        row.predicted_price == pytest.approx(price, rel=1e-5) for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [predictions.learn_price_from_attributes, predictions.learn_price_from_location],
)
def test_high_cardinality_types_are_distinguished_without_label_leakage(
    spark, tmp_path, job
):
    # Each of 1,500 types has eight training places, and two held-out ones with the other price.
    places = [(n, f"/{n}/", None, None, f"type {n // 10}") for n in range(15_000)]
    hotels = [
        (n, n, 300.0 if (n // 10 % 2 == 0) == (n % 5 > 0) else 30.0)
        for n in range(15_000)
    ]
    rows = job(spark, write_tables(tmp_path, places=places, hotels=hotels)).collect()
    if job is predictions.learn_price_from_location:
        rows = [row for row in rows if row.role == "test"]
    predicted = {(row.place_id // 10 % 2, row.predicted_price) for row in rows}
    (_, high_price), (_, low_price) = sorted(predicted)
    assert low_price < 50 and high_price > 180


def test_models_preserve_resort_prices_and_ignore_outliers_priced_in_cents(
    spark, tmp_path
):
    rng = random.Random(9)
    places = [(1, "/1/", 10.0, 10.0), (2, "/2/", 10.5, 10.5)]
    hotels = [(n, 1, 100 * rng.lognormvariate(0, 0.1)) for n in range(10_000)]
    hotels += [(n, 2, 2_000.0 if n % 9 else 200_000.0) for n in range(10_000, 10_100)]
    source = write_tables(tmp_path, places=places, hotels=hotels)

    zones_df = learn_price_zones(spark, source, str(tmp_path)).select(
        "place_id", "zone_price"
    )
    assert dict(zones_df.collect()) == pytest.approx({1: 100, 2: 2_000}, rel=0.1)
    report = StoredTable(spark, tmp_path / "model_errors").read().first()
    assert report.test_count == 2_020
    assert report.error == pytest.approx(report.circle_error, rel=0.05)
    resort = (
        predictions.learn_missing_hotel_prices(spark, source)
        .filter("hotel_id = 10000")
        .first()
    )
    assert resort.predicted_price == pytest.approx(2_000, rel=0.02)


def within_cluster_sum_of_squares(clusters):
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def assert_valid_segments(rows):
    rows = sorted(rows, key=lambda row: (row.log_p50, row.place_id))
    profiles = np.array([row[1:4] for row in rows])
    segments = np.array([r.segment for r in rows])
    assert set(segments) == {1, 2, 3, 4, 5}
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    clusters = [profiles[segments == segment] for segment in range(1, 6)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert (np.diff(centroids[:, 1]) > 0).all()
    nearest_segments = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest_segments == segments).mean() >= 0.95
    assert within_cluster_sum_of_squares(clusters) <= within_cluster_sum_of_squares(
        np.array_split(profiles, 5)
    )
    return [
        (n, *centroid, len(cluster))
        for n, (centroid, cluster) in enumerate(zip(centroids, clusters), 1)
    ]


def test_price_segments_are_valid_and_persisted(spark, source, tmp_path):
    result_df = learn_price_segments(spark, source, str(tmp_path))
    profiles_query = f"""WITH {SUBTREE} SELECT parent_place_id, ln(quantile_cont(nightly_price, 0.25)),
        ln(median(nightly_price)), ln(quantile_cont(nightly_price, 0.75))
        FROM closure JOIN hotels USING (place_id) WHERE nightly_price > 0
        GROUP BY 1 HAVING count(*) >= 5"""
    assert_rows(result_df.drop("segment"), sql_rows(source, profiles_query))
    saved_df = StoredTable(spark, tmp_path / "price_segments").read()
    assert_rows(saved_df, assert_valid_segments(result_df.collect()))


@pytest.mark.parametrize(
    "prices",
    [
        [50.0] * 900 + [60.0 + offset for offset in range(100)],
        [10.0] * 101 + [20.0] * 99 + [40.0, 80.0, 160.0] * 100,
    ],
    ids=["mostly_alike", "almost_equal_classes"],
)
def test_price_segments_handle_duplicate_profiles(spark, tmp_path, prices):
    places = [(place_id, f"/{place_id}/") for place_id in range(len(prices))]
    hotels = [(place_id, place_id, price) for place_id, price in enumerate(prices)] * 5
    source = write_tables(tmp_path, places=places, hotels=hotels)
    assert_valid_segments(learn_price_segments(spark, source).collect())


def test_zones_are_smaller_where_prices_vary_and_generalise_to_unseen_hotels(spark):
    rng = random.Random(8)

    def generate_hotel(in_city):
        if not in_city:
            return (rng.uniform(20, 30), rng.uniform(20, 30)), 40 * rng.lognormvariate(
                0, 0.1
            )
        point = rng.uniform(48, 48.1), rng.uniform(2, 2.1)
        return point, (300 if point[1] < 2.05 else 90) * rng.lognormvariate(0, 0.1)

    schema = f"id int, {POINT_FIELD}, nightly_price double"
    train_rows, test_rows = (
        [(n, *generate_hotel(n % 2)) for n in range(size)] for size in (4_000, 400)
    )
    model = fit_zones(create_df(spark, train_rows, schema), min_hotels=12)
    zones = sorted(
        assign_zones(create_df(spark, test_rows, schema), "id", model).collect()
    )
    assert median(zone.zone_height_km for zone in zones[1::2]) < 10
    assert median(zone.zone_height_km for zone in zones[::2]) > 200
    assert (
        mean_absolute_log_error(
            (zone.zone_price, row[2]) for zone, row in zip(zones, test_rows)
        )
        < 0.13
    )


def test_places_with_valid_coordinates_fall_within_assigned_zone(spark, sample):
    zones = {row.place_id: row for row in learn_price_zones(spark, sample).collect()}
    has_valid_coords = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
    points_query = f"""SELECT place_id, min([latitude, longitude]) FILTER ({has_valid_coords})
        FROM places WHERE place_id IS NOT NULL GROUP BY 1"""
    cells = set()
    for place_id, point in sql_rows(sample, points_query):
        zone = zones.pop(place_id)
        assert (zone.zone_id is None) == (zone.zone_price is None) == (point is None)
        if point:
            level, *indexes = map(int, zone.zone_id.split("/"))
            assert indexes == [
                int((degrees + 180) % 360 / 360 * 2**level) for degrees in point
            ]
            cells.add((level, *indexes))
    assert not zones
    ancestor_cells = {
        (n - shift, row >> shift, col >> shift)
        for n, row, col in cells
        for shift in range(1, n + 1)
    }
    assert len(cells) > 10 and not cells & ancestor_cells
