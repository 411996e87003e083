"""DuckDB reference queries for the jobs in ``merges``."""

from georollup.plans.enrich_sql import PLACE_PRICES
from georollup.plans.shared_sql import (
    MERGED_HOTELS,
    MERGED_PLACES,
    VERDICTS,
    substitute_tables,
)
from georollup.plans.stages_sql import ANCESTOR_CLOSURE

CURRENT_HOTELS = f"""
WITH {MERGED_HOTELS}
SELECT hotel_id, place_id, nightly_price FROM merged_hotels"""

PLACE_CHANGE_VERDICTS = f"""
WITH {VERDICTS}
SELECT change_id, place_id, verdict, CASE WHEN verdict = 'ok' AND op <> 'delete'
    THEN ids[1:list_position(ids, place_id)] END AS ancestor_ids
FROM verdicts"""

CURRENT_PLACES = f"WITH {MERGED_PLACES} SELECT * FROM merged_places"

CLOSURE_CHANGES = f"""
WITH {MERGED_PLACES},
earlier AS ({ANCESTOR_CLOSURE}),
later AS {substitute_tables(ANCESTOR_CLOSURE, places="merged_places")}
SELECT *, 'add' AS action FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later)"""

PRICE_CHANGES = f"""
WITH {MERGED_PLACES}, {MERGED_HOTELS},
earlier(old_id, old_price) AS ({PLACE_PRICES}),
later(new_id, new_price) AS
    {substitute_tables(PLACE_PRICES, places="merged_places", hotels="merged_hotels")}
SELECT coalesce(old_id, new_id) AS place_id, CASE
    WHEN old_id IS NULL THEN 'insert' WHEN new_id IS NULL THEN 'delete' ELSE 'update' END AS action,
    old_price, new_price
FROM earlier FULL JOIN later ON old_id = new_id
WHERE old_id IS NULL OR new_id IS NULL OR (old_price IS NULL) <> (new_price IS NULL)
    OR abs(old_price - new_price) > 1e-6"""
