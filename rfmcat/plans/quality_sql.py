"""Reference SQL (DuckDB dialect) for :mod:`rfmcat.plans.quality`."""

from rfmcat.plans.segments_sql import PRELUDE

_VALID = (
    "strftime(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date_id AS VARCHAR) "
    "AND date_id BETWEEN 19000101 AND 20991231"
)

ORDER_LINES_INGEST = "SELECT * FROM order_lines WHERE " + _VALID

ORDER_LINES_QUARANTINE = (
    "SELECT *, CASE WHEN date_id IS NULL THEN 'missing_date' ELSE 'invalid_date' END AS reason "
    "FROM order_lines WHERE date_id IS NULL OR NOT coalesce(" + _VALID + ", false)"
)

UNKNOWN_ITEM_LINES = PRELUDE + """
SELECT item_id, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(nmv) AS DECIMAL(28,4)) AS spend
FROM window_lines
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM product_dim WHERE item_id IS NOT NULL)
GROUP BY item_id
"""

ITEM_KEY_MISMATCH_LINES = PRELUDE + """
SELECT customer_id, order_id, item_id, product_item_id, date_id, nmv, order_status, loaded_at,
       CASE WHEN product_item_id IS NULL THEN 'missing_key' ELSE 'different_key' END AS reason,
       product_item_id IS NULL OR product_item_id NOT IN (SELECT item_id FROM product_dim WHERE item_id IS NOT NULL) AS dropped
FROM window_lines
WHERE product_item_id IS NULL
   OR (item_id IS NOT NULL AND product_item_id <> item_id)
   OR (item_id IS NULL AND product_item_id IS NOT NULL)
"""

FUTURE_DATED_LINES = PRELUDE + """
SELECT customer_id, order_id, item_id, product_item_id, date_id, nmv, order_status, loaded_at,
       CAST(date_diff('day', (SELECT run_date FROM params), CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS days_ahead
FROM order_lines
WHERE date_id > (SELECT run_key FROM params) AND """ + _VALID + """
"""

ARRIVAL_LAG_HISTOGRAM = """
SELECT CAST(date_diff('day', CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE),
                      CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS lines, count(*) FILTER (WHERE order_status = 4) AS completed_lines
FROM order_lines WHERE """ + _VALID + """
GROUP BY 1
"""

DUPLICATE_ORDER_LINES = """
SELECT customer_id, order_id, item_id, product_item_id, date_id, nmv, order_status, loaded_at, count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""

CATALOG_DUPLICATE_ITEMS = """
SELECT item_id, count(*) AS listings,
       count(DISTINCT (level1_id, level2_id, leaf_id)) AS id_variants,
       count(DISTINCT (level1_name, level2_name, leaf_name)) AS name_variants
FROM product_dim WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
"""

UNCATEGORIZED_ITEMS = PRELUDE + """,
items AS (SELECT item_id FROM product_dim WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(level1_id) = 0)
SELECT i.item_id, count(w.item_id) AS lines, CAST(sum(w.nmv) AS DECIMAL(28,4)) AS spend
FROM items i LEFT JOIN window_lines w ON w.item_id = i.item_id
GROUP BY i.item_id
"""

CATEGORY_NAME_VARIANTS = """
WITH names AS (
  SELECT DISTINCT 1 AS type_id, level1_id AS category_id, level1_name AS name FROM product_dim WHERE level1_id IS NOT NULL AND level1_name IS NOT NULL
  UNION SELECT DISTINCT 2, level2_id, level2_name FROM product_dim WHERE level2_id IS NOT NULL AND level2_name IS NOT NULL
  UNION SELECT DISTINCT 3, leaf_id, leaf_name FROM product_dim WHERE leaf_id IS NOT NULL AND leaf_name IS NOT NULL
)
SELECT CAST(type_id AS INTEGER) AS type_id, category_id, count(*) AS raw_names,
       count(DISTINCT lower(trim(regexp_replace(replace(name, chr(8204), ''), '\\s+', ' ', 'g')))) AS clean_names
FROM names GROUP BY 1, 2 HAVING count(*) > 1
"""

SPEND_ANOMALIES = PRELUDE + """
SELECT kind, count(*) AS lines, count(DISTINCT customer_id) AS customers, CAST(sum(nmv) AS DECIMAL(28,4)) AS spend FROM (
  SELECT CASE WHEN nmv IS NULL THEN 'null' WHEN nmv < 0 THEN 'negative' WHEN nmv = 0 THEN 'zero' END AS kind, customer_id, nmv
  FROM window_lines
) WHERE kind IS NOT NULL GROUP BY kind
"""

WINDOW_STATUS_MIX = PRELUDE + """
SELECT order_status, count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(nmv) AS DECIMAL(28,4)) AS spend
FROM order_lines
WHERE date_id >= (SELECT cutoff_key FROM params) AND date_id <= (SELECT run_key FROM params) AND """ + _VALID + """
GROUP BY order_status
"""
