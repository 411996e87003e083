"""Common table expressions shared by the DuckDB reference queries.

They favour readability over scalability and share no logic with the Spark code.
"""

#: Haversine distance in kilometres between rows ``a`` and ``b``.
DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1, greatest(0,
    sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
    * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))))"""

#: Height above the equatorial plane. The difference for two points is at most their distance.
Z_COORDINATE = "6371 * sin(radians(latitude)) AS height"
HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def within_radius(radius_km: float) -> str:
    """Build a join condition matching rows ``a`` and ``b`` at most ``radius_km`` apart."""
    padded_radius = radius_km + 0.001
    return f"""b.height BETWEEN a.height - {padded_radius} AND a.height + {padded_radius}
    AND {DISTANCE_KM} <= {radius_km}"""


def substitute_tables(query: str, **tables: str) -> str:
    """Wrap ``query`` in a subquery whose CTEs shadow the named tables with their replacements."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {replacement})"
        for name, replacement in tables.items()
    )
    return f"(WITH {ctes} SELECT * FROM ({query}))"


SEGMENTS = "list_filter(string_split(navigation_path, '/'), lambda s: s <> '')"
PATH_IDS = f"""list_transform({SEGMENTS}, lambda s:
    CASE WHEN regexp_full_match(s, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(s) AS BIGINT) END)"""

CLOSURE = f"""
parsed AS (SELECT *, {PATH_IDS} AS ids FROM places),
chains AS (
    SELECT place_id, ids[1:list_position(ids, place_id)] AS chain
    FROM parsed WHERE list_contains(ids, place_id)),
closure AS (SELECT DISTINCT place_id, unnest(chain) AS parent_place_id FROM chains)"""

POINTS = f"""
points AS (
    SELECT place_id, latitude, longitude, {Z_COORDINATE}
    FROM places WHERE place_id IS NOT NULL AND {HAS_COORDINATES})"""

SUBTREE = f"""{CLOSURE},
subtree AS (
    SELECT parent_place_id AS place_id, nullif(median(nightly_price), -1) AS price,
        count(nightly_price) AS support
    FROM closure LEFT JOIN hotels USING (place_id) GROUP BY 1)"""

DONORS = f"""{SUBTREE}, {POINTS},
donors AS (SELECT * FROM subtree JOIN points USING (place_id) WHERE price IS NOT NULL),
recipients AS (SELECT * FROM subtree JOIN points USING (place_id) WHERE price IS NULL)"""

ENRICHED = f"""{DONORS},
neighbours AS (
    SELECT a.place_id, nullif(median(b.price), -1) AS price, count(*) AS support
    FROM recipients a JOIN donors b ON {within_radius(10)} GROUP BY 1),
enriched AS (
    SELECT place_id, coalesce(s.price, n.price) AS price, s.price AS own, n.price AS borrowed,
        CASE WHEN s.price IS NOT NULL THEN s.support WHEN n.price IS NOT NULL THEN n.support
            ELSE 0 END AS support
    FROM subtree s LEFT JOIN neighbours n USING (place_id))"""


def donors_within_radius(centres_table: str, radius_km: float) -> str:
    """Build a subquery of distinct centre-donor pairs in range, with their minimum distance."""
    return f"""(
    SELECT a.place_id, b.place_id AS donor_place_id, min({DISTANCE_KM}) AS distance_km,
        min(b.price) AS donor_price
    FROM {centres_table} a JOIN donors b ON {within_radius(radius_km)} GROUP BY 1, 2)"""


QUOTES = r"""
written AS (
    SELECT DISTINCT *,
        coalesce(price_text, CAST(price_decimal AS VARCHAR), CAST(price_float AS VARCHAR)) AS text
    FROM rate_quotes),
quotes AS (
    SELECT *, CAST(quoted_at AS DATE) AS quote_day,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(text) AS DOUBLE)) THEN TRY_CAST(trim(text) AS DOUBLE)
        END AS price
    FROM written)"""

MERGED_HOTELS = """
last_changes AS (
    SELECT * FROM hotel_changes
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged_hotels AS (
    SELECT hotel_id, place_id, nightly_price, CAST(NULL AS BIGINT) AS last_change_id
    FROM hotels ANTI JOIN last_changes USING (hotel_id)
    UNION ALL
    SELECT hotel_id, place_id, nightly_price, change_id FROM last_changes WHERE op <> 'delete')"""

VERDICTS = f"""
edits AS (SELECT DISTINCT *, {PATH_IDS} AS ids FROM place_changes),
verdicts AS (
    SELECT *, CASE
        WHEN place_id IS NULL THEN 'null_id'
        WHEN op = 'delete' THEN 'ok'
        WHEN navigation_path IS NULL THEN 'null_path'
        WHEN list_count(ids) < len(ids) THEN 'bad_segment'
        WHEN NOT list_contains(ids, place_id) THEN 'own_id_missing'
        WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
            THEN 'bad_coordinates'
        ELSE 'ok' END AS verdict
    FROM edits)"""

MERGED_PLACES = f"""{VERDICTS},
last_edits AS (
    SELECT * FROM verdicts WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged_places AS (
    SELECT place_id, navigation_path, latitude, longitude
    FROM places ANTI JOIN last_edits USING (place_id)
    UNION ALL
    SELECT place_id, navigation_path, latitude, longitude FROM last_edits WHERE op <> 'delete')"""
