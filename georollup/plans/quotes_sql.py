"""DuckDB reference queries for the jobs in ``quotes``."""

from georollup.plans.shared_sql import CLOSURE, QUOTES

QUOTE_PRICES = f"""
WITH {QUOTES}
SELECT quote_id, CASE
    WHEN price_text IS NOT NULL THEN 'text'
    WHEN price_decimal IS NOT NULL THEN 'decimal'
    WHEN price_float IS NOT NULL THEN 'float'
    ELSE 'none' END AS source, price
FROM quotes"""

MONTHLY_PRICES = f"""
WITH {CLOSURE}, {QUOTES},
kept AS (
    SELECT * FROM quotes WHERE hotel_id IS NOT NULL AND stay_date IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, stay_date ORDER BY quoted_at DESC, quote_id DESC) = 1)
SELECT parent_place_id AS place_id, CAST(date_trunc('month', stay_date) AS DATE) AS stay_month,
    count(*) AS quote_count, nullif(median(price), -1) AS median_price
FROM kept JOIN closure USING (place_id) GROUP BY 1, 2"""
