"""DuckDB reference query for ``repair.rebuild_paths``."""

from georollup.plans.shared_sql import MERGED_PLACES, substitute_tables
from georollup.plans.stages_sql import PATH_CHAINS

REBUILT_PATHS = f"""
WITH RECURSIVE {MERGED_PLACES},
links AS MATERIALIZED (
    SELECT place_id, min(ancestor_ids[-2]) AS parent_id
    FROM {substitute_tables(PATH_CHAINS, places="merged_places")} GROUP BY 1),
walks(place_id, trail) AS (
    SELECT place_id, [place_id] FROM links
    UNION ALL
    SELECT w.place_id, list_prepend(parent_id, trail)
    FROM walks w JOIN links l ON l.place_id = trail[1] WHERE NOT list_contains(trail, parent_id)),
ended AS (
    SELECT w.place_id, trail, CASE WHEN l.place_id IS NULL THEN 'detached' ELSE 'ok' END AS status
    FROM walks w LEFT JOIN links l ON l.place_id = trail[1] WHERE parent_id IS NULL)
SELECT place_id, coalesce(status, 'cycle') AS status,
    '/' || array_to_string(trail, '/') || '/' AS navigation_path,
    CAST(len(trail) AS INTEGER) AS depth
FROM links LEFT JOIN ended USING (place_id)"""
