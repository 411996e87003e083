"""DuckDB reference queries for the jobs in ``warehouse``."""

from georollup.plans.shared_sql import CLOSURE, ENRICHED

UPSERT_EFFECTS = f"""
WITH {ENRICHED},
stored AS (
    SELECT place_id, count(*) AS row_count, max(representative_nightly_price) AS old_price
    FROM warehouse_prices WHERE place_id IS NOT NULL GROUP BY 1)
SELECT place_id, coalesce(row_count, 0) AS old_rows, old_price, price AS new_price, CASE
    WHEN support IS NULL THEN 'stale'
    WHEN row_count IS NULL THEN 'insert'
    WHEN row_count > 1 THEN 'collapse'
    WHEN (old_price IS NULL AND price IS NULL) OR abs(old_price - price) <= 1e-6 THEN 'same'
    WHEN price IS NULL THEN 'erase'
    WHEN old_price IS NULL THEN 'gain'
    ELSE 'change' END AS action
FROM stored FULL JOIN enriched USING (place_id)"""

UNCORRECTED_PRICES = (
    "SELECT * FROM warehouse_prices ANTI JOIN price_corrections USING (place_id)"
)

CORRECTED_PRICES = f"{UNCORRECTED_PRICES} UNION ALL SELECT * FROM price_corrections"

CLEANED_PRICES = f"""
WITH {CLOSURE}
SELECT place_id, CASE WHEN count(DISTINCT representative_nightly_price) = 1
    THEN max(representative_nightly_price) END AS representative_nightly_price
FROM warehouse_prices WHERE place_id IN (SELECT parent_place_id FROM closure) GROUP BY 1"""
