"""Reference SQL (DuckDB dialect) for :mod:`rfmcat.plans.history`."""

from rfmcat.plans.segments_sql import PRELUDE

_SNAPSHOTS = PRELUDE + """,
flat_snapshot AS (
  SELECT s.*, p.segment_code AS prev_segment_code
  FROM flat_scored s
  LEFT JOIN (SELECT DISTINCT category_id, customer_id, segment_code FROM rfm_level1_prev) p
    ON p.category_id = s.category_id AND p.customer_id = s.customer_id
),
detail_snapshot AS (
  SELECT s.*, p.segment_code AS prev_segment_code, p.recency_band AS prev_recency_band,
         p.frequency_band AS prev_frequency_band, p.monetary_band AS prev_monetary_band
  FROM detail_scored s
  LEFT JOIN (SELECT DISTINCT type_id, category_id, customer_id, segment_code, recency_band, frequency_band, monetary_band
             FROM rfm_detail_prev) p
    ON p.type_id = s.type_id AND p.category_id = s.category_id AND p.customer_id = s.customer_id
)
"""

PREVIOUS_FLAT_LABELS = "SELECT DISTINCT category_id, customer_id, segment_code FROM rfm_level1_prev"

PREVIOUS_DETAIL_LABELS = """
SELECT DISTINCT type_id, category_id, customer_id, segment_code, recency_band, frequency_band, monetary_band
FROM rfm_detail_prev
"""

SNAPSHOT_KEY_CONFLICTS = """
SELECT snapshot, type_id, category_id, customer_id, count(DISTINCT segment_code) AS codes, count(*) AS stored_rows
FROM (
  SELECT 'level1' AS snapshot, 1 AS type_id, category_id, customer_id, segment_code FROM rfm_level1_prev
  UNION ALL SELECT 'detail', type_id, category_id, customer_id, segment_code FROM rfm_detail_prev
) s
GROUP BY ALL HAVING count(DISTINCT segment_code) > 1
"""

SEGMENT_MIGRATION = _SNAPSHOTS + """
SELECT category_id, prev_segment_code, segment_code, count(*) AS customers FROM flat_snapshot GROUP BY ALL
"""

HIERARCHY_SEGMENT_MIGRATION = _SNAPSHOTS + """
SELECT CAST(type_id AS INTEGER) AS type_id, category_id, prev_segment_code, segment_code, count(*) AS customers
FROM detail_snapshot GROUP BY ALL
"""

BAND_TRANSITIONS = _SNAPSHOTS + """
SELECT CAST(type_id AS INTEGER) AS type_id, metric, prev_band, band, count(*) AS customers FROM (
  SELECT type_id, 'recency' AS metric, prev_recency_band AS prev_band, recency_band AS band FROM detail_snapshot WHERE prev_segment_code IS NOT NULL
  UNION ALL SELECT type_id, 'frequency', prev_frequency_band, frequency_band FROM detail_snapshot WHERE prev_segment_code IS NOT NULL
  UNION ALL SELECT type_id, 'monetary', prev_monetary_band, monetary_band FROM detail_snapshot WHERE prev_segment_code IS NOT NULL
) GROUP BY ALL
"""

SEGMENT_DROPOUTS = _SNAPSHOTS + """
SELECT DISTINCT p.category_id, p.customer_id, p.segment_code AS last_segment_code
FROM rfm_level1_prev p
WHERE p.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flat_snapshot s WHERE s.category_id = p.category_id AND s.customer_id = p.customer_id)
"""

NEW_SEGMENT_CUSTOMERS = _SNAPSHOTS + """
SELECT category_id, customer_id, segment_code FROM flat_snapshot WHERE prev_segment_code IS NULL
"""

HIERARCHY_NEW_AND_DROPPED = _SNAPSHOTS + """,
cur AS (SELECT DISTINCT type_id, category_id, customer_id FROM detail_snapshot WHERE customer_id IS NOT NULL),
prv AS (SELECT DISTINCT type_id, category_id, customer_id FROM rfm_detail_prev WHERE customer_id IS NOT NULL)
SELECT CAST(coalesce(c.type_id, p.type_id) AS INTEGER) AS type_id, coalesce(c.category_id, p.category_id) AS category_id,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND p.customer_id IS NOT NULL) AS continuing,
       count(*) FILTER (WHERE p.customer_id IS NULL) AS new_customers,
       count(*) FILTER (WHERE c.customer_id IS NULL) AS dropped
FROM cur c FULL OUTER JOIN prv p
  ON c.type_id = p.type_id AND c.category_id = p.category_id AND c.customer_id = p.customer_id
GROUP BY 1, 2
"""

SNAPSHOT_ROW_NUMBERS = PRELUDE + """
SELECT row_num, (row_num - 1) // 4000000 AS batch, type_id, category_id, customer_id, segment_code FROM (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, type_id, category_id) AS row_num,
         CAST(type_id AS INTEGER) AS type_id, category_id, customer_id, segment_code
  FROM detail_scored
)
"""
