"""DuckDB reference queries that compute the streaming jobs' final tables from the full feeds."""

from georollup.plans.enrich_sql import PLACE_PRICES
from georollup.plans.shared_sql import (
    CLOSURE,
    DONORS,
    Z_COORDINATE,
    HAS_COORDINATES,
    MERGED_HOTELS,
    QUOTES,
    VERDICTS,
    substitute_tables,
    within_radius,
)

HOTEL_MIRROR = f"WITH {MERGED_HOTELS} SELECT * FROM merged_hotels"

CURRENT_PLACE_PRICES = f"""
WITH {MERGED_HOTELS}
SELECT * FROM {substitute_tables(PLACE_PRICES, hotels="merged_hotels")}"""

PRICE_JUMPS = """
WITH priced AS (
    SELECT DISTINCT *, CASE WHEN op <> 'delete' AND nightly_price > 0 THEN nightly_price END
        AS new_price
    FROM hotel_changes)
SELECT change_id, hotel_id,
    lag(new_price) OVER (PARTITION BY hotel_id ORDER BY changed_at, change_id) AS old_price,
    new_price
FROM priced QUALIFY new_price >= 2 * old_price OR old_price >= 2 * new_price"""

PROVISIONAL_PRICES = f"""
WITH {DONORS}, {VERDICTS},
accepted AS (SELECT *, {Z_COORDINATE} FROM verdicts WHERE verdict = 'ok' AND op <> 'delete'),
found AS (
    SELECT DISTINCT change_id, b.place_id AS donor_id, price
    FROM (SELECT * FROM accepted WHERE {HAS_COORDINATES}) a JOIN donors b ON {within_radius(10)}
    WHERE a.place_id <> b.place_id)
SELECT change_id, place_id, count(donor_id) AS donor_count,
    nullif(median(price), -1) AS provisional_price
FROM accepted LEFT JOIN found USING (change_id) GROUP BY 1, 2"""

CLEAN_QUOTES = f"""
WITH {QUOTES}
SELECT quote_id, hotel_id, place_id, stay_date, price, quote_day
FROM quotes WHERE hotel_id IS NOT NULL AND stay_date IS NOT NULL AND price IS NOT NULL"""

DAILY_MEDIANS = f"""
WITH {CLOSURE}, {QUOTES}
SELECT parent_place_id AS place_id, quote_day, count(*) AS quote_count,
    nullif(median(price), -1) AS median_price
FROM quotes JOIN closure USING (place_id)
WHERE price IS NOT NULL AND received_at <= quoted_at + INTERVAL 24 HOUR GROUP BY 1, 2"""
