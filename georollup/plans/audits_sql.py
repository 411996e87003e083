"""DuckDB reference queries for the jobs in ``audits``."""

from georollup.plans.shared_sql import (
    CLOSURE,
    DISTANCE_KM,
    HAS_COORDINATES,
    POINTS,
    SUBTREE,
)

PATH_ISSUES = f"""
WITH {CLOSURE},
issues AS (
    SELECT place_id, navigation_path, unnest(CASE
        WHEN place_id IS NULL THEN ['null_id']
        WHEN list_count(ids) < len(ids) THEN ['bad_segment']
        WHEN NOT list_contains(ids, place_id) THEN ['own_id_missing']
        ELSE [
            CASE WHEN list_position(ids, place_id) < len(ids) THEN 'ids_after_own' END,
            CASE WHEN list_unique(ids) < len(ids) THEN 'repeated_id' END,
            CASE WHEN navigation_path <> '/' || array_to_string(ids, '/') || '/'
                THEN 'irregular_form' END] END) AS issue
    FROM parsed)
SELECT *, count(*) AS row_count FROM issues WHERE issue IS NOT NULL GROUP BY ALL"""

MISSING_ANCESTORS = f"""
WITH {CLOSURE}
SELECT parent_place_id AS place_id, count(*) AS descendant_count,
    (SELECT count(*) FROM hotels h WHERE h.place_id = c.parent_place_id) AS ignored_hotel_count
FROM closure c ANTI JOIN places p ON p.place_id = c.parent_place_id GROUP BY parent_place_id"""

PARENT_CONFLICTS = f"""
WITH {CLOSURE},
links AS (
    SELECT place_id AS claimant, unnest(chain[2:]) AS child_id, unnest(chain[:-2]) AS parent_id
    FROM chains),
claims AS (
    SELECT child_id AS place_id, parent_id, count(DISTINCT claimant) AS claim_count
    FROM links WHERE child_id <> parent_id GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY claim_count DESC, parent_id) = 1
    AS preferred
FROM claims QUALIFY count(*) OVER (PARTITION BY place_id) > 1"""

PARENT_DISTANCES = f"""
WITH {CLOSURE}, {POINTS},
links AS (SELECT DISTINCT place_id, chain[-2] AS parent_id FROM chains WHERE len(chain) > 1),
measured AS (
    SELECT l.place_id, parent_id, min({DISTANCE_KM}) AS distance_km
    FROM links l JOIN points a USING (place_id) JOIN points b ON b.place_id = parent_id
    GROUP BY 1, 2)
SELECT * FROM links LEFT JOIN measured USING (place_id, parent_id)"""

HOTEL_DISTANCES = f"""
WITH {POINTS}
SELECT hotel_id, place_id, CASE WHEN a.latitude + a.longitude IS NOT NULL
    THEN (SELECT min({DISTANCE_KM}) FROM points b WHERE b.place_id = a.place_id) END AS distance_km
FROM hotels a"""

EXCLUDED_HOTELS = f"""
WITH {CLOSURE},
judged AS (
    SELECT hotel_id, place_id, nightly_price, CASE
        WHEN place_id IS NULL THEN 'null_place'
        WHEN NOT EXISTS (FROM places p WHERE p.place_id = h.place_id) THEN 'unknown_place'
        WHEN NOT EXISTS (FROM chains c WHERE c.place_id = h.place_id) THEN 'broken_path'
        WHEN nightly_price IS NULL THEN 'null_price' END AS reason
    FROM hotels h)
SELECT * FROM judged WHERE reason IS NOT NULL"""

KEY_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_key_rows,
    count(DISTINCT {key}) AS distinct_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
    (SELECT count({key}) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1))
        AS repeated_keys,
    (SELECT count({key}) FROM (
        SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1 HAVING count(*) > 1))
        AS conflicting_keys
FROM {table}"""
    for table, key in [
        ("places", "place_id"),
        ("hotels", "hotel_id"),
        ("warehouse_prices", "place_id"),
    ]
)

COORDINATE_ISSUES = f"""
WITH {SUBTREE},
judged AS (
    SELECT place_id, latitude, longitude, CASE
        WHEN latitude IS NULL AND longitude IS NULL THEN 'missing'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'half_missing'
        WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude_range'
        WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude_range'
        WHEN latitude = 0 AND longitude = 0 THEN 'zero_point' END AS issue,
        {HAS_COORDINATES} AND price IS NOT NULL AS gives_price
    FROM places LEFT JOIN subtree USING (place_id))
SELECT * FROM judged WHERE issue IS NOT NULL"""

DUPLICATE_PLACES = rf"""
WITH named AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(place_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
        AS name
    FROM places WHERE {HAS_COORDINATES})
SELECT a.place_id, b.place_id AS other_place_id, min({DISTANCE_KM}) AS distance_km
FROM named a JOIN named b USING (name)
WHERE name <> '' AND a.place_id < b.place_id GROUP BY 1, 2 HAVING distance_km <= 1"""

PRICE_OUTLIERS = """
WITH centred AS (
    SELECT hotel_id, place_id, nightly_price,
        median(nightly_price) OVER (PARTITION BY place_id) AS median_price
    FROM hotels WHERE place_id IS NOT NULL AND nightly_price IS NOT NULL)
SELECT *, 0.6745 * (nightly_price - median_price)
    / nullif(median(abs(nightly_price - median_price)) OVER place, 0) AS score
FROM centred WINDOW place AS (PARTITION BY place_id)
QUALIFY count(*) OVER place >= 5 AND abs(score) > 3.5"""
