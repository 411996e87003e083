"""DuckDB reference queries for the jobs in ``enrich``."""

from georollup.plans.shared_sql import (
    CLOSURE,
    ENRICHED,
    POINTS,
    substitute_tables,
    within_radius,
)

PLACE_PRICES = f"""
WITH {ENRICHED}
SELECT place_id, price AS representative_nightly_price FROM enriched"""

VALIDATED_PLACE_PRICES = f"""
WITH clean_hotels AS (
    SELECT * FROM (SELECT DISTINCT * FROM hotels) WHERE hotel_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY hotel_id) = 1 AND nightly_price > 0),
judged AS (
    SELECT DISTINCT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude <> 0 OR longitude <> 0) AS usable
    FROM places),
clean_places AS (
    SELECT place_id, navigation_path, CASE WHEN usable THEN latitude END AS latitude,
        CASE WHEN usable THEN longitude END AS longitude
    FROM judged)
SELECT * FROM {substitute_tables(PLACE_PRICES, places="clean_places", hotels="clean_hotels")}"""

PLACE_PRICES_BY_STARS = f"""
WITH {CLOSURE}, {POINTS},
classes AS (SELECT DISTINCT stars FROM hotels WHERE stars IS NOT NULL),
own AS (
    SELECT parent_place_id AS place_id, k.stars, nullif(median(nightly_price), -1) AS price
    FROM closure c JOIN classes k ON true
    LEFT JOIN hotels h ON h.place_id = c.place_id AND h.stars = k.stars GROUP BY 1, 2),
near AS MATERIALIZED (
    SELECT a.place_id, b.place_id AS other_id FROM points a
    JOIN (FROM points SEMI JOIN (FROM own WHERE price IS NOT NULL) USING (place_id)) b
    ON {within_radius(10)})
SELECT place_id, stars, price AS representative_nightly_price, false AS filled
FROM own WHERE price IS NOT NULL
UNION ALL
SELECT gap.place_id, gap.stars, median(donor.price), true
FROM own gap JOIN near USING (place_id)
JOIN own donor ON donor.place_id = other_id AND donor.stars = gap.stars
WHERE gap.price IS NULL GROUP BY 1, 2 HAVING median(donor.price) <> -1"""
