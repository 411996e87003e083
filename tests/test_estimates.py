"""Compare approximate and exact aggregates on tables large enough to exceed sketch capacity."""

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from georollup.plans import estimates
from georollup.plans.shared_sql import (
    CLOSURE,
    DISTANCE_KM,
    Z_COORDINATE,
    HAS_COORDINATES,
    POINTS,
    QUOTES,
    within_radius,
)
from georollup.sources.stored import StoredTable
from georollup.sources.tables import read_table
from tests.odd_rows import HOTELS, STAY_DATE, EDGE_CASE_ROWS, RATE_QUOTES, timestamp_at
from tests.support import assert_rows, sql_rows, write_tables


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    rng = random.Random(7)
    hotels = [
        (
            n,
            rng.choice([-2, -3, -4]),
            rng.lognormvariate(4, 1),
            3,
            rng.gauss(60, 0.3),
            20.0,
        )
        for n in range(10**6, 10**6 + 25_000)
    ]
    quotes = [
        (
            n,
            n,
            place_id,
            STAY_DATE,
            repr(price),
            None,
            None,
            timestamp_at(n % 300),
            timestamp_at(300),
        )
        for n, place_id, price, *_ in hotels
    ]
    tables = {
        **EDGE_CASE_ROWS,
        "hotels": HOTELS + hotels,
        "rate_quotes": RATE_QUOTES + quotes,
    }
    return write_tables(
        tmp_path_factory.mktemp("large"), base=data_dir / "sf0.001", **tables
    )


def assert_rank_within_error(prices, estimate, quantile, rank_error):
    prices = np.array(prices)
    assert (prices < estimate).sum() <= (quantile + rank_error) * len(prices)
    assert (prices > estimate).sum() <= (1 - quantile + rank_error) * len(prices)


def test_approx_subtree_median_is_within_rank_error(spark, source):
    query = f"""WITH {CLOSURE} SELECT parent_place_id, list(nightly_price)
        FROM closure LEFT JOIN hotels USING (place_id) GROUP BY 1"""
    expected = dict(sql_rows(source, query))
    for place_id, count, estimate in estimates.approx_subtree_median(
        spark, source
    ).collect():
        prices = [price for price in expected.pop(place_id) if price is not None]
        assert count == len(prices) and (estimate is None) == (count == 0)
        if prices:
            assert_rank_within_error(prices, estimate, 0.5, 0.01)
    assert not expected


def test_approx_quoted_hotels_is_within_tolerance_and_ignores_duplicates(spark, source):
    query = f"""WITH {CLOSURE} SELECT parent_place_id, count(DISTINCT hotel_id)
        FROM closure JOIN rate_quotes USING (place_id) WHERE hotel_id IS NOT NULL GROUP BY 1"""
    rows = estimates.approx_quoted_hotels(spark, source).collect()
    assert dict(rows) == pytest.approx(dict(sql_rows(source, query)), rel=0.05)

    quotes_df = read_table(spark, source, "rate_quotes")
    tables_with_duplicates = {
        "places": read_table(spark, source, "places"),
        "rate_quotes": quotes_df.union(quotes_df).repartition(5),
    }
    assert_rows(estimates.approx_quoted_hotels(spark, tables_with_duplicates), rows)


@pytest.mark.parametrize(
    "in_parts", [False, True], ids=["at_once", "late_repeated_and_stopped"]
)
def test_approx_weekly_percentiles_are_within_rank_error(
    spark, source, tmp_path, monkeypatch, in_parts
):
    tables = {
        name: read_table(spark, source, name) for name in ("places", "rate_quotes")
    }

    def load_batch(condition):
        batch = {**tables, "rate_quotes": tables["rate_quotes"].filter(condition)}
        return estimates.approx_weekly_quote_percentiles(spark, batch, str(tmp_path))

    if in_parts:
        load_batch("day(received_at) < 14")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(StoredTable, "upsert", Mock(side_effect=InterruptedError))
            load_batch("quote_id % 2 = 0")
    weekly_df = load_batch("day(received_at) >= 12" if in_parts else "true")
    query = f"""WITH {CLOSURE}, {QUOTES}
        SELECT parent_place_id, CAST(date_trunc('week', quoted_at) AS DATE), list(price)
        FROM closure JOIN quotes USING (place_id) WHERE price IS NOT NULL GROUP BY 1, 2"""
    expected = {
        (place_id, week): prices for place_id, week, prices in sql_rows(source, query)
    }
    for place_id, week, count, *percentiles in weekly_df.collect():
        prices = expected.pop((place_id, week))
        assert count == len(prices) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.1, 0.5, 0.9)):
            assert_rank_within_error(prices, estimate, quantile, 0.02)
    assert not expected
    sketches_df = StoredTable(spark, tmp_path / "daily_quote_sketches").read()
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 16_000


def test_replace_days_overwrites_only_specified_days(spark, tmp_path):
    def load_batch(name, prices, **options):
        quotes = [
            (h, 1, 1, STAY_DATE, price, None, None, timestamp_at(h), timestamp_at(99))
            for h, price in prices.items()
        ]
        source = write_tables(tmp_path / name, places=[(1, "/1/")], rate_quotes=quotes)
        weekly_df = estimates.approx_weekly_quote_percentiles(
            spark, source, str(tmp_path), **options
        )
        return weekly_df.select("quote_count", "p10_price", "p90_price")

    assert_rows(load_batch("first", {1: "10", 2: "20", 25: "30"}), [(3, 10.0, 30.0)])
    corrected_df = load_batch(
        "corrected", {1: "15", 26: "40"}, replace_days=[timestamp_at(1).date()]
    )
    assert_rows(corrected_df, [(3, 15.0, 40.0)])


def test_approx_wide_circle_median_is_within_error_bounds(spark, source):
    query = f"""WITH {POINTS},
        centres AS (FROM points QUALIFY
            row_number() OVER (PARTITION BY place_id ORDER BY latitude, longitude) = 1),
        standing AS (SELECT *, {Z_COORDINATE} FROM hotels WHERE nightly_price IS NOT NULL AND {HAS_COORDINATES})
        SELECT a.place_id, {DISTANCE_KM} <= 45, list(nightly_price)
        FROM centres a JOIN standing b ON {within_radius(55)} GROUP BY 1, 2"""
    prices = defaultdict(
        list, {(p, is_inner): values for p, is_inner, values in sql_rows(source, query)}
    )
    result_df = estimates.approx_wide_circle_median(spark, source)
    expected_ids = sql_rows(
        source, f"WITH {POINTS} SELECT DISTINCT place_id FROM points"
    )
    assert_rows(result_df.select("place_id"), expected_ids)
    for place_id, count, estimate in result_df.collect():
        inner = np.array(prices[place_id, True])
        outer = prices[place_id, True] + prices[place_id, False]
        assert len(inner) <= count <= len(outer) and (estimate is None) == (count == 0)
        if count:
            assert min(outer) <= estimate <= max(outer)
            assert (
                max((inner < estimate).sum(), (inner > estimate).sum()) <= 0.52 * count
            )
