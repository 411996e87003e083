"""Tests for the main pricing job and its variants on small, hand-computed examples."""

from collections import defaultdict
from itertools import count
from statistics import median

import pytest
from georollup.plans import evaluation, fills, stages
from georollup.plans.shared_sql import POINTS, within_radius
from georollup.plans.stages_sql import SUBTREE_MEDIANS
from georollup.sources.output import Output
from tests.support import assert_rows, create_df, sql_rows, write_tables

# place_id -> (ancestor IDs including itself, own hotel prices, subtree median price)
FOREST = {
    138386: ([138386], [44.0, 42.0], 43.0),
    21538: ([138386, 21538], [60.0, 48.0], 34.5),
    73712: ([138386, 21538, 73712], [47.0], 17.5),
    4: ([138386, 21538, 73712, 4], [12.0, 22.0, 13.0], 13.0),
    251678: ([251678], [88.0, 60.0, 44.0, 66.0], 65.5),
    5: ([251678, 5], [65.0, 77.0], 71.0),
    6: ([6], [None], None),
}

# place_id -> (latitude, longitude, own price, expected filled price)
NEIGHBOURHOOD = {
    1: (0.0, 0.0, 100.0, 100.0),
    2: (0.0, 0.05, 200.0, 200.0),
    3: (0.0, 0.06, 900.0, 900.0),
    10: (0.0, 0.01, None, 200.0),
    11: (0.0, 0.12, None, 550.0),
    12: (0.0, -0.0899, None, 100.0),
    13: (0.0, -0.09, None, None),
    20: (10.0, 179.99, 50.0, 50.0),
    21: (10.0, -179.99, None, 50.0),
    22: (10.0, -179.98, -1.0, 50.0),
    30: (89.99, 0.0, 70.0, 70.0),
    31: (89.99, 180.0, None, 70.0),
    40: (None, None, None, None),
    41: (None, None, 5.0, 5.0),
}
EXPECTED_FILLED_PRICES = [(place_id, row[3]) for place_id, row in NEIGHBOURHOOD.items()]


@pytest.fixture(scope="module")
def neighbourhood(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("neighbourhood"),
        places=[
            (place_id, f"/{place_id}/", *row[:2])
            for place_id, row in NEIGHBOURHOOD.items()
        ],
        hotels=[
            (place_id, place_id, row[2]) for place_id, row in NEIGHBOURHOOD.items()
        ],
    )


def test_prices_roll_up_the_hierarchy(spark):
    paths = [
        (place_id, "/".join(map(str, ["", *row[0], ""])))
        for place_id, row in FOREST.items()
    ]
    hotels = [(place_id, price) for place_id, row in FOREST.items() for price in row[1]]
    source = {
        "places": create_df(spark, paths, "place_id int, navigation_path string"),
        "hotels": create_df(spark, hotels, "place_id int, nightly_price double"),
    }
    expected_closure = [
        (place_id, ancestor_id)
        for place_id, row in FOREST.items()
        for ancestor_id in row[0]
    ]
    assert_rows(stages.ancestor_closure(spark, source), expected_closure)
    assert_rows(
        stages.subtree_median(spark, source),
        [(place_id, row[2]) for place_id, row in FOREST.items()],
    )


def test_holdout_error_is_reported(spark, neighbourhood, tmp_path):
    evaluation.neighbour_holdout_error(spark, neighbourhood, str(tmp_path))
    errors = [550 - 100, 500 - 200, 900 - 150]
    assert_rows(
        Output(spark, tmp_path).table("holdout_error").read(), [(3, median(errors))]
    )


def test_fill_until_stable_matches_iterative_reference(spark, sample):
    neighbours = defaultdict(set)
    pairs_query = f"""WITH {POINTS}
        SELECT a.place_id, b.place_id FROM points a JOIN points b ON {within_radius(10)}"""
    for place_id, neighbour_id in sql_rows(sample, pairs_query):
        neighbours[place_id].add(neighbour_id)
    subtree_medians = dict(sql_rows(sample, SUBTREE_MEDIANS))
    priced = {
        place_id: (price, 0)
        for place_id, price in subtree_medians.items()
        if price is not None
    }
    for iteration in count(1):
        newly_filled = {
            place_id: (median(priced[donor_id][0] for donor_id in donor_ids), iteration)
            for place_id in subtree_medians.keys() - priced.keys()
            if (donor_ids := neighbours[place_id] & priced.keys())
        }
        if not newly_filled:
            break
        priced |= newly_filled
    assert iteration > 3
    expected = [
        (place_id, *priced.get(place_id, (None, None))) for place_id in subtree_medians
    ]
    assert_rows(fills.fill_until_stable(spark, sample), expected)
