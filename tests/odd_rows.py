"""Edge-case rows for the source tables. All data, including names, is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

MAX_BIGINT = 2**63 - 1
STAY_DATE = date(2025, 6, 30)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 00:00 on Monday, 2025-03-03."""
    return datetime(2025, 3, 3) + timedelta(hours=hours)


PLACES = [
    (-1, "/-1/", 60.0, 20.0, "country", "administrative", "coastal", "Northland"),
    (-2, "/-1/-2/", 60.01, 20.0, "town", "settlement", "coastal", "Café Bay"),
    (-2, "/-1/-2/", 60.01, 20.0, "town", "settlement", "coastal", "Café Bay"),
    (-3, "-1//-002/-2/-3/-4", 60.011, 20.0, None, None, None, " CAFÉ\t\nbay "),
    (-4, "/-1/-4/", 60.02, 20.0, "town", "settlement", None, "Cafe Bay"),
    (-4, "/-30/-4/", 60.03, 380.0, "city", "settlement", None, ""),
    (-5, "/-1/-99/-5/", 60.05, 20.05, "park", "nature", "rural", None),
    (-5, "", 10.0, 179.995, "park", "nature", "rural", " "),
    (-6, "/-1/-2/", 60.0, 20.01),
    (-7, "/-1/-8/-7/", None, 20.0),
    (-8, "/-1/-7/-8/", None, None),
    (-9, "/-1/-9/", 119.99, 200.0),
    (None, "/-1/-10/", 60.0, 20.0),
    (MAX_BIGINT, f"/-1/{MAX_BIGINT}/", 60.0, 20.0),
    # Places across the antimeridian, across the pole, and at the default coordinates.
    (-30, "/-30/", 10.0, 179.99, "country"),
    (-31, "/-30/-31/", 10.0, -179.99),
    (-32, "/-30/-32/", -89.99, 0.0),
    (-33, "/-30/-33/", -89.99, 180.0),
    (-34, "/-30/-34/", -90.0, -180.0),
    (-35, "/-30/-35/", 0.0, 0.0),
    (-36, "/-30/-35/-36/", -0.0, 0.0),
    # Places whose median hotel or neighbour price equals the sentinel value.
    (-40, "/-40/", -70.0, 100.0),
    (-41, "/-41/", -70.01, 100.0),
    (-42, "/-42/", -70.025, 100.0),
    (-43, "/-43/", -70.03, 100.0),
    # A line of places 9 km apart with a price at one end, followed by two antipodal places.
    *[
        (-50 - step, f"/{-50 - step}/", -75.0 - 0.08 * step, -100.0)
        for step in range(4)
    ],
    (-61, "/-60/-61/", 72.0, 0.0),
    (-62, "/-60/-62/", -72.0, 180.0),
]

HOTELS = [
    (-1, -2, 100.0, 3, 60.01, 20.0, "Harbour Inn"),
    (-1, -2, 100.0, 3, 60.01, 20.0, "Harbour Inn"),
    (-1, -3, 80.0, 3, 60.011, 20.0, "harbour inn"),
    (-2, -2, 0.0, None, None, 20.0),
    (-3, -2, 9000.0, 5, 60.0, 380.0),
    (-4, -2, 101.0, 7, 0.0, 0.0),
    (-5, -2, None, 1, 60.0, 20.0),
    (None, -4, 55.5, 2, 60.02, 20.0),
    (-6, -6, 70.0, 2, 60.0, 20.012),
    (-7, -99, 75.0, 2, 60.05, 20.05),
    (-8, None, 76.0, 2, -89.995, 77.0),
    (None, None, None),
    (-9, -7, 30.0, 1),
    (-10, -30, 50.0, 1, 10.0, 179.99),
    (-11, -32, 70.0, 1, -89.99, 0.0),
    (-12, -35, -20.0, 4),
    (-13, -40, -1.0, 1, -70.0, 100.0),
    (-14, -41, -3.0, 1, -70.0, 100.0),
    (-15, -42, 1.0, 1, -70.0, 100.0),
    (-16, -50, 44.0, 1),
]

WAREHOUSE_PRICES = [
    *[(-2, 10.0), (-2, 10.0), (-2, None), (-3, 5.0), (-3, 6.0), (-4, None), (-5, None)],
    *[
        (-31, 55.5000005),
        (-41, -3.0),
        (-42, 1.0),
        (-43, None),
        (-99, 1.0),
        (-1000, 2.0),
    ],
    *[(None, 3.0), (None, None)],
]

PRICE_CORRECTIONS = [
    (-2, None),
    (-4, 1.0),
    (-4, 1.0),
    (-4, 2.0),
    (-2000, 4.0),
    (None, 5.0),
]

HOTEL_CHANGES = [
    (-9, -1, "update", -4, 50.0, timestamp_at(1), timestamp_at(400)),
    (-8, -1, "update", -4, 200.0, timestamp_at(2), timestamp_at(2)),
    (-8, -1, "update", -4, 200.0, timestamp_at(2), timestamp_at(2)),
    (-7, -1, "update", -4, 100.0, timestamp_at(2), timestamp_at(1)),
    (-6, -1, "insert", -4, 100.0, timestamp_at(168), timestamp_at(168)),
    (-5, -16, "delete", None, None, timestamp_at(170), timestamp_at(170)),
    (-4, -16, "update", -50, 45.0, timestamp_at(169), timestamp_at(600)),
    (-3, -20, "delete", None, None, timestamp_at(3), timestamp_at(3)),
    (-2, -20, "update", None, None, timestamp_at(4), timestamp_at(4)),
    (-1, -20, "update", -53, 60.0, timestamp_at(1000), timestamp_at(1000)),
]

PLACE_CHANGES = [
    (-12, -2, "update", "/ -30 /-2/", 10.0, 179.98, timestamp_at(1), timestamp_at(500)),
    (-11, -2, "update", "/-1/-2/x/", 60.0, 20.0, timestamp_at(2), timestamp_at(2)),
    (-10, -3, "update", "/-1/-3/", 91.0, None, timestamp_at(1), timestamp_at(1)),
    (-9, -4, "delete", None, None, None, timestamp_at(1), timestamp_at(1)),
    (-9, -4, "delete", None, None, None, timestamp_at(1), timestamp_at(1)),
    (-8, -70, "insert", "/-1/-4/-70/", 60.0, 20.0, timestamp_at(1), timestamp_at(1)),
    (
        -7,
        -70,
        "update",
        "/+0/-4/-70/-5/",
        None,
        180.0,
        timestamp_at(1),
        timestamp_at(300),
    ),
    (-6, None, "delete", None, None, None, timestamp_at(1), timestamp_at(1)),
    (-5, -71, "insert", None, 0.0, 0.0, timestamp_at(1), timestamp_at(1)),
    (
        -4,
        -72,
        "insert",
        f"/{MAX_BIGINT + 1}/-72/",
        0.0,
        0.0,
        timestamp_at(1),
        timestamp_at(1),
    ),
    (-3, -73, "insert", "//", 0.0, 0.0, timestamp_at(1), timestamp_at(1)),
    (-2, -41, "update", "/-42/-41/", -70.0, 100.0, timestamp_at(1), timestamp_at(1)),
    (-1, -42, "update", "/-41/-42/", -70.025, 100.0, timestamp_at(1), timestamp_at(1)),
]

RATE_QUOTES = [
    (
        -9,
        -1,
        -2,
        STAY_DATE,
        " +007.5 ",
        Decimal("1.00"),
        None,
        timestamp_at(23.5),
        timestamp_at(47.5),
    ),
    (
        -9,
        -1,
        -2,
        STAY_DATE,
        " +007.5 ",
        Decimal("1.00"),
        None,
        timestamp_at(23.5),
        timestamp_at(47.5),
    ),
    (-8, -1, -4, STAY_DATE, None, None, 0.1, timestamp_at(23.5), timestamp_at(47.51)),
    (
        -7,
        -1,
        -2,
        STAY_DATE,
        "12,5",
        Decimal("12.50"),
        None,
        timestamp_at(30),
        timestamp_at(30),
    ),
    (
        -6,
        -2,
        -2,
        STAY_DATE,
        None,
        Decimal("-1.00"),
        3.0,
        timestamp_at(1),
        timestamp_at(0),
    ),
    (-5, -2, -99, STAY_DATE, "125e-1", None, None, timestamp_at(2), timestamp_at(2)),
    (
        -4,
        None,
        -40,
        STAY_DATE,
        "-1.",
        None,
        None,
        timestamp_at(167.9),
        timestamp_at(168),
    ),
    (-3, -3, None, None, "1e999", None, None, timestamp_at(1), timestamp_at(1)),
    (-2, -3, -3, STAY_DATE, None, None, float("nan"), timestamp_at(1), timestamp_at(1)),
    (-1, -3, -3, STAY_DATE, None, None, None, timestamp_at(1), timestamp_at(1)),
]

EDGE_CASE_ROWS = {
    "places": PLACES,
    "hotels": HOTELS,
    "warehouse_prices": WAREHOUSE_PRICES,
    "price_corrections": PRICE_CORRECTIONS,
    "hotel_changes": HOTEL_CHANGES,
    "place_changes": PLACE_CHANGES,
    "rate_quotes": RATE_QUOTES,
}
