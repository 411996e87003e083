import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from georollup.functions import geo
from georollup.functions.names import normalised_name
from georollup.functions.paths import (
    ancestor_chain,
    format_path,
    parse_path_ids,
    try_path_ids,
)
from georollup.functions.prices import float_to_price, text_to_price, to_price
from tests.support import POINT_FIELD, distance_km, create_df


def apply(spark, column_fn, data_type, values):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_paths_are_parsed_as_integers(spark):
    # The malformed paths are synthetic test data.
    cases = {
        "/7/1204/": [7, 1204],
        "7//007": [7, 7],
        "/ +1 /-2/": [1, -2],
        "": [],
        "//": [],
        f"/{2**63 - 1}/{-(2**63)}/": [2**63 - 1, -(2**63)],
        f"/1/{2**63}/": None,
        "/1/x/": None,
        "/1.0/": None,
        "/1 2/": None,
        "/ /": None,
        "/\t1/": None,
        "/1\n": None,
        "/١/": None,
        None: None,
    }
    assert apply(spark, try_path_ids, "string", cases) == list(cases.values())


def test_long_path_round_trips_without_truncation(spark):
    path = "".join(f"/{place_id}" for place_id in range(50_000)) + "/"
    assert apply(
        spark, lambda text: format_path(parse_path_ids(text)), "string", [path]
    ) == [path]


def test_ancestor_chain_ends_at_first_occurrence_of_place_id(spark):
    cases = {
        (12, "/0/1/121/12/24/32/"): [0, 1, 121, 12],
        (0, "/0/"): [0],
        (2, "/1/1/2/3/2/"): [1, 1, 2],
        (9, "/1/2/"): None,
        (None, "/1/"): None,
    }
    chain = ancestor_chain(parse_path_ids(col("path")), col("id"))
    rows = create_df(spark, cases, "id bigint, path string").select(chain).collect()
    assert [row[0] for row in rows] == list(cases.values())


def test_text_to_price_parses_valid_values_and_nulls_invalid_ones(spark):
    # The malformed prices are synthetic test data.
    valid = {
        "12.": 12.0,
        " +007.5 ": 7.5,
        "125e-1": 12.5,
        ".5": 0.5,
        "-1": -1.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "12,5",
        "1 2",
        "1d",
        "0x10",
        "1\n",
        "NaN",
        "Infinity",
        "1e999",
        None,
    ]
    assert apply(spark, text_to_price, "string", valid) == list(valid.values())
    assert set(apply(spark, text_to_price, "string", invalid)) == {None}


def test_float_to_price_uses_shortest_decimal_representation(spark):
    rng = np.random.default_rng(1)
    values = np.float32(
        [0.1, 0.0, -19.99, 33554448, 1e-45, *10 ** rng.uniform(-8, 14, 5_000)]
    )
    actual = apply(spark, float_to_price, "float", values.tolist())
    assert actual == [float(str(value)) for value in values]
    assert (
        apply(spark, float_to_price, "float", [math.nan, -math.inf, None]) == [None] * 3
    )


@pytest.mark.parametrize(
    "kind, value",
    [("decimal(12,2)", Decimal("0.10")), ("float", 0.1), ("string", "0.1")],
)
def test_to_price_preserves_decimal_value_across_input_types(spark, kind, value):
    df = create_df(spark, [(value,)], f"value {kind}")
    assert df.select(to_price(df.value, df.schema[0].dataType)).first()[0] == 0.1


def test_names_are_normalised(spark):
    cases = {" CAFÉ\t\r\n Bay ": "café bay", "I I": "i i", " ": "", None: None}
    assert apply(spark, normalised_name, "string", cases) == list(cases.values())


def test_haversine_distances(spark):
    paris = (48.866667, 2.333333)
    new_york = (40.7830603, -73.9712488)
    pairs = [
        (paris, new_york),
        (paris, paris),
        ((10.0, 350.0), (10.0, -10.0)),
        ((100.0, 0.0), (80.0, 180.0)),
        ((12.0, 30.0), (-12.0, -150.0)),
        ((None, 0.0), paris),
    ]
    df = create_df(spark, pairs, f"{POINT_FIELD}, other_{POINT_FIELD}")
    distances = [row[0] for row in df.select(geo.haversine_km(df[0], df[1])).collect()]
    assert distances[0] == pytest.approx(5828.28, abs=0.5)
    assert distances[1:] == pytest.approx([0, 0, 0, math.pi * 6371, None], abs=1e-3)


def test_snap_to_grid_stays_within_max_displacement(spark):
    rng = np.random.default_rng(2)
    points = [
        *zip(rng.uniform(-90, 90, 3_000), rng.uniform(-180, 360, 3_000)),
        (90.0, 0.0),
    ]
    df = create_df(spark, [(point,) for point in points], POINT_FIELD)
    snapped = df.select("point", geo.snap_to_grid(df.point, 2.0)).collect()
    assert 1.5 < max(distance_km(*row) for row in snapped) <= 2.0
