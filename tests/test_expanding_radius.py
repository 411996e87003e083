"""Check that the search radius expands only for places that are still missing a price."""

from georollup.plans.fills import fill_expanding_radius
from tests.support import assert_rows, rows_read, write_tables
from tests.test_worked_examples import equator_point


def test_larger_radii_do_not_rescan_filled_places(spark, tmp_path):
    town_places = [(n, f"/{n}/", *equator_point(n / 1_000)) for n in range(2_000)]
    source = write_tables(
        tmp_path,
        places=[*town_places, (-1, "/-1/", *equator_point(40))],
        hotels=[(1, 0, 80.0)],
    )
    with rows_read(spark) as single_radius_reads:
        fill_expanding_radius(spark, source, radii_km=[10])
    with rows_read(spark) as multi_radius_reads:
        result_df = fill_expanding_radius(spark, source)
    filled_rows = [(n, 80.0, 10, 1) for n in range(1, len(town_places))]
    assert_rows(result_df, [(-1, 80.0, 50, 1), (0, 80.0, 0, 0), *filled_rows])
    # Excluding the town scans its unpriced and filled rows once each; no other rescan is allowed.
    assert sum(multi_radius_reads) - sum(single_radius_reads) < 2.5 * len(town_places)


def test_expanding_radius_handles_nulls_duplicates_and_sentinels(spark, tmp_path):
    # Place 2 matches on one of its two points. Donor prices near place 7 average exactly -1.
    locations = [
        (1, 0),
        (1, 0),
        (2, 20),
        (2, 300),
        (3, 45),
        (3, 45),
        (4, 400),
        (None, 1),
    ]
    locations += [(5, 900), (6, 902), (7, 901), (8, 920)]
    places = [(key, f"/{key or 1}/", *equator_point(km)) for key, km in locations] + [
        (9, "/9/")
    ]
    hotels = [
        (1, 1, 80.0),
        (2, 1, None),
        (3, None, 5.0),
        (4, 5, -3.0),
        (5, 6, 1.0),
        (6, 8, 70.0),
    ]
    assert_rows(
        fill_expanding_radius(
            spark, write_tables(tmp_path, places=places, hotels=hotels)
        ),
        [
            (1, 80.0, 0, 0),
            (2, 80.0, 25, 1),
            (3, 80.0, 50, 1),
            (4, None, None, 0),
            (5, -3.0, 0, 0),
            (6, 1.0, 0, 0),
            (7, None, 10, 2),
            (8, 70.0, 0, 0),
            (9, None, None, 0),
        ],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(fill_expanding_radius(spark, write_tables(tmp_path)), [])
