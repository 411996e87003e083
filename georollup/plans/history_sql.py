"""DuckDB reference queries for the jobs in ``history``."""

from georollup.plans.shared_sql import CLOSURE

PRICE_PERIODS = """
WITH instants AS (
    SELECT *, CASE WHEN op = 'delete' THEN 'absent' ELSE concat(place_id, '@', nightly_price + 0)
        END AS state
    FROM hotel_changes
    QUALIFY row_number() OVER (PARTITION BY hotel_id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM instants
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY hotel_id ORDER BY changed_at))
SELECT hotel_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY hotel_id ORDER BY changed_at) AS valid_to,
    place_id, nightly_price
FROM turns QUALIFY op <> 'delete'"""

WEEKLY_PRICES = f"""
WITH {CLOSURE},
weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', changed_at) AS DATE) AS week_start FROM hotel_changes),
last_changes AS (
    SELECT * FROM weeks JOIN hotel_changes ON changed_at < week_start + 7
    QUALIFY row_number() OVER (
        PARTITION BY week_start, hotel_id ORDER BY changed_at DESC, change_id DESC) = 1),
standing AS (
    SELECT week_start, place_id, nightly_price
    FROM (FROM weeks JOIN hotels ON true) ANTI JOIN last_changes USING (week_start, hotel_id)
    UNION ALL
    SELECT week_start, place_id, nightly_price FROM last_changes WHERE op <> 'delete')
SELECT week_start, parent_place_id AS place_id, count(*) AS priced_count,
    nullif(median(nightly_price), -1) AS subtree_price
FROM standing JOIN closure USING (place_id) WHERE nightly_price IS NOT NULL GROUP BY 1, 2"""
