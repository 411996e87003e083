"""DuckDB reference queries for the jobs in ``reports``."""

from georollup.plans.shared_sql import CLOSURE, ENRICHED

SUBTREE_QUARTILES = f"""
WITH {CLOSURE}
SELECT parent_place_id AS place_id, count(*) AS priced_count, min(nightly_price) AS min_price,
    quantile_cont(nightly_price, 0.25) AS p25_price, median(nightly_price) AS median_price,
    quantile_cont(nightly_price, 0.75) AS p75_price, max(nightly_price) AS max_price
FROM closure JOIN hotels USING (place_id) WHERE nightly_price IS NOT NULL GROUP BY 1"""

SUBTREE_SIZES = f"""
WITH {CLOSURE},
members AS (SELECT place_id AS member_id, chain, unnest(chain) AS ancestor_id FROM chains),
shapes AS (
    SELECT ancestor_id AS place_id,
        count(DISTINCT member_id) FILTER (member_id <> ancestor_id) AS descendant_count,
        count(DISTINCT member_id) FILTER (chain[-2] = ancestor_id) AS child_count,
        CAST(max(list_position(list_reverse(chain), ancestor_id) - 1) AS INTEGER) AS height
    FROM members GROUP BY 1),
loads AS (
    SELECT parent_place_id AS place_id, count(h.place_id) AS hotel_count
    FROM closure c LEFT JOIN hotels h ON h.place_id = c.place_id GROUP BY 1)
SELECT * FROM shapes JOIN loads USING (place_id)"""

BREADCRUMBS = f"""
WITH {CLOSURE},
names AS (SELECT place_id, min(place_name) AS name FROM places WHERE place_name <> '' GROUP BY 1),
firsts AS (SELECT place_id, min(chain) AS chain FROM chains GROUP BY 1),
steps AS (SELECT DISTINCT place_id, chain, unnest(chain) AS id FROM firsts)
SELECT s.place_id, list(id ORDER BY list_position(chain, id)) AS ancestor_ids,
    string_agg(coalesce(name, '#' || id), ' > ' ORDER BY list_position(chain, id)) AS breadcrumb
FROM steps s LEFT JOIN names n ON n.place_id = id GROUP BY 1"""

CHEAPEST_HOTELS = f"""
WITH {CLOSURE},
offers AS (
    SELECT parent_place_id AS place_id, hotel_id, min(nightly_price) AS nightly_price
    FROM closure JOIN hotels USING (place_id)
    WHERE hotel_id IS NOT NULL AND nightly_price > 0 GROUP BY 1, 2)
SELECT place_id, CAST(row_number() OVER by_price AS INTEGER) AS position, hotel_id, nightly_price
FROM offers WINDOW by_price AS (PARTITION BY place_id ORDER BY nightly_price, hotel_id)
QUALIFY position <= 5"""

HOTEL_PRICE_RANKS = f"""
WITH {CLOSURE}
SELECT hotel_id, parent_place_id AS ancestor_id, nightly_price,
    count(*) OVER (PARTITION BY parent_place_id) AS priced_count,
    rank() OVER (PARTITION BY parent_place_id ORDER BY nightly_price) - 1 AS cheaper_count,
    cheaper_count / priced_count AS cheaper_share
FROM closure JOIN hotels USING (place_id) WHERE nightly_price IS NOT NULL"""

PRICE_RATIOS = f"""
WITH {ENRICHED},
links AS (
    SELECT place_id, min(chain[-2]) AS parent_id, min(chain[1]) AS root_id
    FROM chains WHERE len(chain) > 1 GROUP BY 1)
SELECT l.place_id, e.price AS representative_nightly_price,
    parent_id, CASE WHEN p.price > 0 THEN e.price / p.price END AS parent_ratio,
    root_id, CASE WHEN r.price > 0 THEN e.price / r.price END AS root_ratio
FROM links l JOIN enriched e USING (place_id)
JOIN enriched p ON p.place_id = parent_id JOIN enriched r ON r.place_id = root_id
WHERE e.price IS NOT NULL"""
