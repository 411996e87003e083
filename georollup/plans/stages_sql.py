"""DuckDB reference queries for the jobs in ``stages``."""

from georollup.plans.shared_sql import (
    CLOSURE,
    DONORS,
    ENRICHED,
    POINTS,
    SUBTREE,
    donors_within_radius,
    within_radius,
)

PATH_IDS = f"WITH {CLOSURE} SELECT place_id, ids AS path_ids FROM parsed"

PATH_CHAINS = f"WITH {CLOSURE} SELECT place_id, chain AS ancestor_ids FROM chains"

CHAIN_MEMBERS = (
    f"WITH {CLOSURE} SELECT place_id, unnest(chain) AS parent_place_id FROM chains"
)

ANCESTOR_CLOSURE = f"WITH {CLOSURE} SELECT * FROM closure"

HOTELS_BY_ANCESTOR = f"""
WITH {CLOSURE}
SELECT parent_place_id, c.place_id, hotel_id, nightly_price, h.place_id IS NOT NULL AS has_hotel
FROM closure c LEFT JOIN hotels h ON h.place_id = c.place_id"""

GROUPED_MEDIANS = """
SELECT place_id, count(*) AS hotel_count, count(nightly_price) AS priced_count,
    nullif(median(nightly_price), -1) AS median_price
FROM hotels WHERE place_id IS NOT NULL GROUP BY 1"""

SUBTREE_MEDIANS = f"""
WITH {SUBTREE}
SELECT place_id, price AS representative_nightly_price FROM subtree"""

LOCATED_PRICES = f"""
WITH {DONORS}
SELECT place_id, CASE WHEN price IS NULL THEN 'recipient' ELSE 'donor' END AS role,
    price AS representative_nightly_price, latitude, longitude, count(*) AS row_count
FROM subtree JOIN points USING (place_id) GROUP BY ALL"""

RADIUS_PAIRS = f"WITH {DONORS} SELECT * FROM {donors_within_radius('recipients', 10)}"

NEIGHBOUR_MEDIANS = f"""
WITH {ENRICHED}
SELECT place_id AS unfilled_place_id, price AS unfilled_representative_nightly_price
FROM neighbours"""

CANDIDATE_PRICES = f"""
WITH {ENRICHED}
SELECT place_id, own AS subtree_price, borrowed AS neighbour_price FROM enriched"""

FILLED_WAREHOUSE_PRICES = f"""
WITH {POINTS},
donors AS (
    SELECT * FROM warehouse_prices JOIN points USING (place_id)
    WHERE representative_nightly_price IS NOT NULL),
medians AS (
    SELECT a.place_id, nullif(median(b.representative_nightly_price), -1) AS price
    FROM points a JOIN donors b ON {within_radius(10)} GROUP BY 1)
SELECT place_id, coalesce(representative_nightly_price, price) AS representative_nightly_price
FROM warehouse_prices LEFT JOIN medians USING (place_id)"""
