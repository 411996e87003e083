"""DuckDB reference queries for the jobs in ``fills``."""

from georollup.plans.shared_sql import (
    DISTANCE_KM,
    DONORS,
    ENRICHED,
    donors_within_radius,
)

NEAREST_PRICED_PLACES = f"""
WITH {DONORS},
pairs AS (
    SELECT a.place_id, b.place_id AS donor_place_id, min({DISTANCE_KM}) AS distance_km,
        min(b.price) AS donor_price
    FROM recipients a JOIN donors b ON true GROUP BY 1, 2)
SELECT place_id, CAST(row_number() OVER closeness AS INTEGER) AS position,
    donor_place_id, distance_km, donor_price
FROM pairs WINDOW closeness AS (PARTITION BY place_id ORDER BY distance_km, donor_place_id)
QUALIFY position <= 3"""

PRICES_FROM_NEAREST = f"""
WITH {DONORS},
closest AS (
    SELECT * FROM {donors_within_radius("recipients", 10)}
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_km, donor_place_id) = 1)
SELECT place_id, coalesce(price, donor_price) AS representative_nightly_price,
    donor_place_id, distance_km
FROM subtree LEFT JOIN closest USING (place_id)"""

DISTANCE_WEIGHTED_PRICES = f"""
WITH {DONORS}
SELECT place_id,
    coalesce(price, sum(donor_price / (1 + distance_km)) / sum(1 / (1 + distance_km)))
        AS representative_nightly_price,
    count(donor_place_id) AS donor_count
FROM subtree LEFT JOIN {donors_within_radius("recipients", 10)} USING (place_id)
GROUP BY place_id, price"""

PRICES_WITHIN_ROOT = f"""
WITH {DONORS},
roots AS (SELECT place_id, list(DISTINCT chain[1]) AS ids FROM chains GROUP BY 1),
pairs AS (
    SELECT p.* FROM {donors_within_radius("recipients", 10)} p
    JOIN roots own USING (place_id) JOIN roots other ON other.place_id = donor_place_id
    WHERE list_has_any(own.ids, other.ids))
SELECT place_id, coalesce(price, nullif(median(donor_price), -1)) AS representative_nightly_price,
    count(donor_place_id) AS donor_count
FROM subtree LEFT JOIN pairs USING (place_id) GROUP BY place_id, price"""

PRICES_BY_EXPANDING_RADIUS = f"""
WITH {DONORS},
rings AS (
    SELECT *, CASE WHEN distance_km <= 10 THEN 10 WHEN distance_km <= 25 THEN 25 ELSE 50 END AS ring
    FROM {donors_within_radius("recipients", 50)}),
innermost AS (SELECT * FROM rings QUALIFY ring = min(ring) OVER (PARTITION BY place_id))
SELECT place_id, coalesce(price, nullif(median(donor_price), -1)) AS representative_nightly_price,
    CASE WHEN price IS NOT NULL THEN 0 ELSE min(ring) END AS radius_km,
    count(donor_place_id) AS donor_count
FROM subtree LEFT JOIN innermost USING (place_id) GROUP BY place_id, price"""

PRICES_FROM_ANCESTORS = f"""
WITH {ENRICHED},
members AS (SELECT place_id, chain, unnest(chain) AS ancestor_id FROM chains),
offers AS (
    SELECT m.place_id, ancestor_id, s.price AS offer,
        list_position(list_reverse(chain), ancestor_id) - 1 AS levels_up
    FROM members m JOIN subtree s ON s.place_id = ancestor_id WHERE s.price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.place_id ORDER BY levels_up, ancestor_id) = 1)
SELECT e.place_id, coalesce(price, offer) AS representative_nightly_price, ancestor_id,
    CAST(levels_up AS INTEGER) AS levels_up
FROM enriched e LEFT JOIN offers o ON o.place_id = CASE WHEN price IS NULL THEN e.place_id END"""
