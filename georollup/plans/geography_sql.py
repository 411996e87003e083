"""DuckDB reference queries for the jobs in ``geography``."""

from georollup.plans.shared_sql import (
    CLOSURE,
    DISTANCE_KM,
    DONORS,
    ENRICHED,
    Z_COORDINATE,
    HAS_COORDINATES,
    POINTS,
    donors_within_radius,
    within_radius,
)

ESTIMATED_POINTS = f"""
WITH {CLOSURE},
usable AS (
    SELECT DISTINCT place_id, radians(latitude) AS north, radians(longitude) AS east FROM places
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude <> 0 OR longitude <> 0)),
means AS (
    SELECT parent_place_id AS place_id, count(north) AS point_count,
        avg(cos(north) * cos(east)) AS x, avg(cos(north) * sin(east)) AS y, avg(sin(north)) AS z,
        sqrt(x * x + y * y + z * z) >= 0.000001 AS defined
    FROM closure LEFT JOIN usable USING (place_id) GROUP BY 1)
SELECT place_id, point_count,
    CASE WHEN defined THEN degrees(atan2(z, sqrt(x * x + y * y))) END AS latitude,
    CASE WHEN defined THEN coalesce(nullif(degrees(atan2(y, x)), -180), 180) END AS longitude
FROM means ANTI JOIN usable USING (place_id)"""

HOTEL_RADIUS_MEDIANS = f"""
WITH {POINTS},
standing AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, nightly_price, latitude, longitude, {Z_COORDINATE}
    FROM hotels WHERE nightly_price IS NOT NULL AND {HAS_COORDINATES}),
found AS (
    SELECT DISTINCT place_id, row_id, nightly_price FROM points a JOIN standing b ON {within_radius(10)})
SELECT place_id, count(row_id) AS hotel_count, nullif(median(nightly_price), -1) AS median_price
FROM (SELECT DISTINCT place_id FROM points) LEFT JOIN found USING (place_id) GROUP BY 1"""

ORPHAN_PLACES = f"""
WITH {CLOSURE}, {POINTS},
orphans AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {Z_COORDINATE}
    FROM hotels ANTI JOIN chains USING (place_id)),
hosts AS (SELECT * FROM points SEMI JOIN chains USING (place_id)),
closest AS (
    SELECT row_id, b.place_id AS new_place_id, {DISTANCE_KM} AS distance_km
    FROM (SELECT * FROM orphans WHERE {HAS_COORDINATES}) a JOIN hosts b ON {within_radius(10)}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_km, new_place_id) = 1)
SELECT hotel_id, place_id, new_place_id, distance_km
FROM orphans LEFT JOIN closest USING (row_id)"""

PRICE_MAP = f"""
WITH {ENRICHED},
zooms(zoom, size) AS (VALUES (0, 8e0), (1, 1e0), (2, 0.125e0)),
members AS (
    SELECT DISTINCT zoom, CAST(floor(latitude / size) AS INTEGER) AS cell_row,
        CAST(floor(longitude / size) AS INTEGER) AS cell_column, place_id, price
    FROM enriched JOIN points USING (place_id) JOIN zooms ON true
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT zoom, cell_row, cell_column, count(*) AS place_count, count(price) AS priced_count,
    median(price) AS median_price
FROM members GROUP BY ALL"""

MARKET_PRICES = f"""
WITH RECURSIVE {DONORS},
links AS MATERIALIZED {donors_within_radius("donors", 10)},
reached(place_id, origin_id) AS (
    SELECT place_id, place_id FROM subtree WHERE price IS NOT NULL
    UNION
    SELECT donor_place_id, origin_id FROM reached JOIN links USING (place_id)
    WHERE origin_id < donor_place_id),
members AS (SELECT place_id, min(origin_id) AS market_id FROM reached GROUP BY 1)
SELECT place_id, market_id, count(*) OVER market AS market_size,
    median(price) OVER market AS market_price
FROM members JOIN subtree USING (place_id) WINDOW market AS (PARTITION BY market_id)"""
