"""Reference SQL (DuckDB dialect) for :mod:`rfmcat.plans.nightly`."""

from rfmcat.plans.replays_sql import LAST_7_DAYS, multi_run_sql

# White space as Unicode defines it, and the zero-width non-joiner.
_WHITE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

NIGHTLY_DASHBOARD_REFRESH = multi_run_sql(LAST_7_DAYS, flat=False, loaded_by_then=True) + f""",
spelled AS (
  SELECT type_id, category_id, nullif(regexp_replace(regexp_replace(name, '^[{_WHITE}\\x{{200C}}]+|[{_WHITE}\\x{{200C}}]+$', '', 'g'), '[{_WHITE}]+', ' ', 'g'), '') AS name
  FROM (SELECT 1 AS type_id, level1_id AS category_id, level1_name AS name FROM product_dim
        UNION ALL SELECT 2, level2_id, level2_name FROM product_dim UNION ALL SELECT 3, leaf_id, leaf_name FROM product_dim)
),
counted AS (SELECT type_id, category_id, name, count(*) AS listed FROM spelled WHERE name IS NOT NULL GROUP BY ALL),
names AS (SELECT type_id, category_id, first(name ORDER BY listed DESC, name) AS category_name FROM counted GROUP BY ALL)
SELECT date_id, type_id, category_id, category_name, segment_code, count(*) AS customers,
       count(*) FILTER (WHERE prev_segment_code IS NULL) AS new_customers,
       count(*) FILTER (WHERE prev_segment_code <> segment_code) AS moved_customers,
       CAST(sum(frequency) AS BIGINT) AS orders, CAST(sum(monetary) AS DECIMAL(38,4)) AS spend
FROM snapshots LEFT JOIN names USING (type_id, category_id)
GROUP BY date_id, type_id, category_id, category_name, segment_code"""
