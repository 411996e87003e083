"""DuckDB reference queries for the jobs in ``evaluation``."""

from georollup.plans.shared_sql import DONORS, ENRICHED, donors_within_radius

PRICE_PROVENANCE = f"""
WITH {ENRICHED}
SELECT place_id, price AS representative_nightly_price, CASE
    WHEN own IS NOT NULL THEN 'subtree'
    WHEN borrowed IS NOT NULL THEN 'neighbours'
    WHEN NOT EXISTS (FROM places p WHERE p.place_id = e.place_id) THEN 'no_place_row'
    WHEN NOT EXISTS (FROM points p WHERE p.place_id = e.place_id) THEN 'no_coordinates'
    ELSE 'no_neighbour_price' END AS source, support
FROM enriched e"""

PRICE_COVERAGE = f"""
WITH {ENRICHED},
members AS (SELECT DISTINCT chain[1] AS root_id, unnest(chain) AS place_id FROM chains),
counts AS (
    SELECT root_id, count(*) AS place_count, count(own) AS subtree_count,
        count(borrowed) AS filled_count, count(*) - count(price) AS unpriced_count
    FROM members JOIN enriched USING (place_id) GROUP BY 1
    UNION ALL
    SELECT NULL, count(*), count(own), count(borrowed), count(*) - count(price) FROM enriched)
SELECT *, subtree_count / nullif(place_count, 0) AS subtree_share,
    (subtree_count + filled_count) / nullif(place_count, 0) AS priced_share
FROM counts"""

RADIUS_SWEEP = f"""
WITH {DONORS},
radii AS (SELECT unnest([1, 2, 5, 10, 25]) AS radius_km),
gaps AS (
    SELECT min(distance_km) AS closest
    FROM subtree LEFT JOIN {donors_within_radius("recipients", 25)} USING (place_id)
    WHERE price IS NULL GROUP BY place_id),
errors AS (
    SELECT radius_km, abs(median(donor_price) - price) AS error
    FROM subtree JOIN {donors_within_radius("donors", 25)} USING (place_id)
    JOIN radii ON distance_km <= radius_km
    WHERE place_id <> donor_place_id GROUP BY radius_km, place_id, price)
SELECT radius_km,
    (SELECT count(*) FROM gaps WHERE closest <= r.radius_km) AS filled_count,
    (SELECT count(*) FROM gaps WHERE closest IS NULL OR closest > r.radius_km) AS unfilled_count,
    (SELECT count(*) FROM errors e WHERE e.radius_km = r.radius_km) AS tested_count,
    (SELECT median(error) FROM errors e WHERE e.radius_km = r.radius_km) AS median_abs_error
FROM radii r"""

HOLDOUT_ESTIMATES = f"""
WITH {DONORS},
peers AS (
    SELECT p.* FROM {donors_within_radius("donors", 10)} p
    ANTI JOIN closure up ON up.place_id = p.place_id AND up.parent_place_id = donor_place_id
    ANTI JOIN closure down ON down.place_id = donor_place_id AND down.parent_place_id = p.place_id
    WHERE p.place_id <> donor_place_id)
SELECT place_id, price AS actual_price, count(donor_price) AS peer_count,
    median(donor_price) AS estimated_price
FROM subtree LEFT JOIN peers USING (place_id) WHERE price IS NOT NULL GROUP BY 1, 2"""
