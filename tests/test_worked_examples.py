"""Tests for the fill rules, reports and audits on small tables with hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from georollup.plans import audits, fills, reports
from georollup.scratch import materialize
from tests.support import assert_rows, write_tables


def equator_point(distance_km):
    """Return the (latitude, longitude) on the equator distance_km east of (0, 0)."""
    return 0.0, math.degrees(distance_km / 6371)


def place(place_id, path, point=(None, None), name=None):
    return place_id, path, *point, None, None, None, name


# Isle (95 km) - Town (100) - Mill (102) - Port (106) - 5 (114) - 6 (122). ID 8 has no row in places.
COAST_TABLES = {
    "places": [
        place(1, "/1/", equator_point(0), "Land"),
        place(2, "/1/2/", equator_point(100), "Town"),
        place(3, "/1/3/", equator_point(106), "Port"),
        place(4, "/1/4/", equator_point(102), "Mill"),
        place(5, "/1/5/", equator_point(114)),
        place(6, "/1/6/", equator_point(122), ""),
        place(7, "/1/8/7/", name="Cave"),
        place(9, "/9/", equator_point(95), "Isle"),
    ],
    "hotels": [
        (1, 2, 10.0),
        (2, 2, 20.0),
        (3, 2, 60.0),
        (4, 3, 100.0),
        (5, 9, 400.0),
        (6, 8, 7.0),
        (7, 2, None),
    ],
}


def priced_rows(*extra_values):
    return [
        (*row, *extra_values) for row in [(1, 40.0), (2, 20.0), (3, 100.0), (9, 400.0)]
    ]


def unpriced_rows(place_ids, *extra_values):
    return [(place_id, None, *extra_values) for place_id in place_ids]


COAST_EXPECTED = {
    fills.fill_from_nearest: [
        *priced_rows(None, None),
        (4, 20.0, 2, 2.0),
        (5, 100.0, 3, 8.0),
        *unpriced_rows([6, 7, 8], None, None),
    ],
    fills.nearest_priced_places: [
        *[(4, 1, 2, 2.0, 20.0), (4, 2, 3, 4.0, 100.0), (4, 3, 9, 7.0, 400.0)],
        *[(5, 1, 3, 8.0, 100.0), (5, 2, 2, 14.0, 20.0), (5, 3, 9, 19.0, 400.0)],
        *[(6, 1, 3, 16.0, 100.0), (6, 2, 2, 22.0, 20.0), (6, 3, 9, 27.0, 400.0)],
    ],
    fills.fill_distance_weighted: [
        *priced_rows(0),
        (4, (20 / 3 + 100 / 5 + 400 / 8) / (1 / 3 + 1 / 5 + 1 / 8), 3),
        (5, 100.0, 1),
        *unpriced_rows([6, 7, 8], 0),
    ],
    fills.fill_within_root: [
        *priced_rows(0),
        (4, 60.0, 2),
        (5, 100.0, 1),
        *unpriced_rows([6, 7, 8], 0),
    ],
    fills.fill_expanding_radius: [
        *priced_rows(0, 0),
        *[(4, 100.0, 10, 3), (5, 100.0, 10, 1), (6, 60.0, 25, 2)],
        *unpriced_rows([7, 8], None, 0),
    ],
    fills.fill_until_stable: [
        *priced_rows(0),
        *[(4, 100.0, 1), (5, 100.0, 1), (6, 100.0, 2)],
        *unpriced_rows([7, 8], None),
    ],
    fills.fill_from_ancestors: [
        *priced_rows(None, None),
        *[
            (4, 100.0, None, None),
            (5, 100.0, None, None),
            (6, 40.0, 1, 1),
            (7, 40.0, 1, 2),
        ],
        *unpriced_rows([8], None, None),
    ],
    reports.subtree_price_quartiles: [
        (1, 4, 10.0, 17.5, 40.0, 70.0, 100.0),
        (2, 3, 10.0, 15.0, 20.0, 40.0, 60.0),
        (3, 1, *[100.0] * 5),
        (9, 1, *[400.0] * 5),
    ],
    reports.subtree_sizes: [
        *[
            (1, 6, 5, 2, 5),
            (2, 0, 0, 0, 4),
            (3, 0, 0, 0, 1),
            (8, 1, 1, 1, 0),
            (9, 0, 0, 0, 1),
        ],
        *[(leaf_id, 0, 0, 0, 0) for leaf_id in (4, 5, 6, 7)],
    ],
    reports.place_breadcrumbs: [
        (1, [1], "Land"),
        (2, [1, 2], "Land > Town"),
        (3, [1, 3], "Land > Port"),
        (4, [1, 4], "Land > Mill"),
        (5, [1, 5], "Land > #5"),
        (6, [1, 6], "Land > #6"),
        (7, [1, 8, 7], "Land > #8 > Cave"),
        (9, [9], "Isle"),
    ],
    reports.cheapest_hotels_per_place: [
        *[(1, 1, 1, 10.0), (1, 2, 2, 20.0), (1, 3, 3, 60.0), (1, 4, 4, 100.0)],
        *[(2, 1, 1, 10.0), (2, 2, 2, 20.0), (2, 3, 3, 60.0)],
        *[(3, 1, 4, 100.0), (9, 1, 5, 400.0)],
    ],
    reports.hotel_price_rank: [
        *[(1, 1, 10.0, 4, 0, 0.0), (1, 2, 10.0, 3, 0, 0.0)],
        *[(2, 1, 20.0, 4, 1, 1 / 4), (2, 2, 20.0, 3, 1, 1 / 3)],
        *[(3, 1, 60.0, 4, 2, 2 / 4), (3, 2, 60.0, 3, 2, 2 / 3)],
        *[
            (4, 1, 100.0, 4, 3, 3 / 4),
            (4, 3, 100.0, 1, 0, 0.0),
            (5, 9, 400.0, 1, 0, 0.0),
        ],
    ],
    reports.price_against_parent: [
        (2, 20.0, 1, 0.5, 1, 0.5),
        *[(place_id, 100.0, 1, 2.5, 1, 2.5) for place_id in (3, 4, 5)],
    ],
    audits.missing_ancestors: [(8, 1, 1)],
    audits.distance_to_parent: [
        *[(2, 1, 100.0), (3, 1, 106.0), (4, 1, 102.0), (5, 1, 114.0), (6, 1, 122.0)],
        (7, 8, None),
    ],
}

INVALID_TABLES = {
    "places": [
        *[place(1, "/1/", (0.0, 0.0))] * 2,
        place(2, "/1/2/", equator_point(50), "Old  Mill"),
        place(2, "/3/2/", equator_point(80), "Old Mill"),
        place(3, "/1/2/3/4/", equator_point(80.5), " old mill"),
        place(4, "1//1/04", (95.0, 0.0)),
        place(5, "/1/", (None, 3.0)),
        place(None, "/1/", (1.0, 200.0)),
    ],
    "hotels": [
        *[(1, 1, price) for price in (9.0, 10.0, 11.0, 12.0, 1100.0)],
        (2, 2, None, None, *equator_point(77)),
        *[(3, 5, 1.0), (4, 99, 1.0), (None, None, 1.0)],
    ],
}
INVALID_EXPECTED = {
    audits.path_audit: [
        (3, "/1/2/3/4/", "ids_after_own", 1),
        (4, "1//1/04", "repeated_id", 1),
        (4, "1//1/04", "irregular_form", 1),
        (5, "/1/", "own_id_missing", 1),
        (None, "/1/", "null_id", 1),
    ],
    audits.parent_conflicts: [(2, 1, 2, True), (2, 3, 1, False)],
    audits.distance_to_place: [
        *[(1, 1, None)] * 5,
        *[(2, 2, 3.0), (3, 5, None), (4, 99, None), (None, None, None)],
    ],
    audits.uncounted_hotels: [
        (2, 2, None, "null_price"),
        (3, 5, 1.0, "broken_path"),
        (4, 99, 1.0, "unknown_place"),
        (None, None, 1.0, "null_place"),
    ],
    audits.key_audit: [
        ("places", 8, 1, 5, 1, 2, 1),
        ("hotels", 9, 1, 4, 0, 1, 1),
        ("warehouse_prices", 0, 0, 0, 0, 0, 0),
    ],
    audits.coordinate_audit: [
        *[(1, 0.0, 0.0, "zero_point", True)] * 2,
        (4, 95.0, 0.0, "latitude_range", False),
        (5, None, 3.0, "half_missing", False),
        (None, 1.0, 200.0, "longitude_range", False),
    ],
    audits.duplicate_places: [(2, 3, 0.5)],
    audits.hotel_price_outliers: [(1, 1, 1100.0, 11.0, 0.6745 * 1089)],
}
EXPECTED = COAST_EXPECTED | INVALID_EXPECTED


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single small job leaves most cores idle."""
    coast_source = write_tables(tmp_path_factory.mktemp("coast"), **COAST_TABLES)
    invalid_source = write_tables(tmp_path_factory.mktemp("flawed"), **INVALID_TABLES)

    def run_job(job):
        return materialize(
            job(spark, coast_source if job in COAST_EXPECTED else invalid_source)
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {job: pool.submit(run_job, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_rows(results[job].result(), EXPECTED[job])
