"""Reference SQL (DuckDB dialect) for :mod:`rfmcat.plans.reports`."""

from rfmcat.plans.segments_sql import PRELUDE

HIGH_VALUE_CUSTOMERS = PRELUDE + """
SELECT * FROM (
  SELECT category_id,
         CAST(row_number() OVER (PARTITION BY category_id
              ORDER BY monetary_band DESC, frequency_band DESC, monetary DESC, customer_id ASC) AS INTEGER) AS customer_rank,
         customer_id, monetary_band, frequency_band, monetary, segment_code
  FROM flat_scored WHERE customer_id IS NOT NULL AND monetary IS NOT NULL
) WHERE customer_rank <= 10
"""

HIERARCHY_HIGH_VALUE_CUSTOMERS = PRELUDE + """
SELECT * FROM (
  SELECT CAST(type_id AS INTEGER) AS type_id, category_id,
         CAST(row_number() OVER (PARTITION BY type_id, category_id
              ORDER BY monetary_band DESC, frequency_band DESC, monetary DESC, customer_id ASC) AS INTEGER) AS customer_rank,
         customer_id, monetary_band, frequency_band, monetary, segment_code
  FROM detail_scored WHERE customer_id IS NOT NULL AND monetary IS NOT NULL
) WHERE customer_rank <= 10
"""

SEGMENT_SUMMARY = PRELUDE + """
SELECT category_id, segment_code, count(*) AS customers, CAST(sum(frequency) AS BIGINT) AS orders,
       CAST(sum(monetary) AS DECIMAL(38,4)) AS spend
FROM flat_scored GROUP BY ALL
"""

HIERARCHY_SEGMENT_SUMMARY = PRELUDE + """
SELECT CAST(type_id AS INTEGER) AS type_id, category_id, segment_code, count(*) AS customers,
       CAST(sum(frequency) AS BIGINT) AS orders, CAST(sum(monetary) AS DECIMAL(38,4)) AS spend
FROM detail_scored GROUP BY ALL
"""

SORTED_SEGMENTS = PRELUDE + """
SELECT * FROM flat_scored
ORDER BY recency DESC, frequency DESC, monetary DESC NULLS LAST, category_id ASC, customer_id ASC NULLS LAST
"""

CATEGORY_BAND_DISTRIBUTION = PRELUDE + """
SELECT category_id, metric, band, count(*) AS customers,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY category_id, metric) AS share
FROM (
  SELECT category_id, 'recency' AS metric, recency_band AS band FROM flat_scored
  UNION ALL SELECT category_id, 'frequency', frequency_band FROM flat_scored
  UNION ALL SELECT category_id, 'monetary', monetary_band FROM flat_scored
) GROUP BY category_id, metric, band
"""

CAMPAIGN_AUDIENCE = PRELUDE + """
SELECT category_id, customer_id, segment_code, monetary FROM flat_scored
WHERE segment_code IN (555, 554, 545, 455) AND customer_id IS NOT NULL
"""

CROSS_CATEGORY_CUSTOMERS = PRELUDE + """
SELECT customer_id, count(*) AS categories, CAST(sum(monetary) AS DECIMAL(38,4)) AS total_monetary, min(recency) AS best_recency
FROM flat_scored WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
"""

CUSTOMER_SEGMENT_PROFILE = PRELUDE + """
SELECT customer_id, CAST(count(*) AS INTEGER) AS categories,
       list({'category_id': category_id, 'segment_code': segment_code} ORDER BY category_id) AS segments
FROM flat_scored WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CATEGORY_SPEND_SHARE = PRELUDE + """,
scored AS (SELECT * FROM flat_scored WHERE customer_id IS NOT NULL),
totals AS (SELECT customer_id, CAST(sum(monetary) AS DECIMAL(38,4)) AS total_monetary FROM scored GROUP BY customer_id)
SELECT s.category_id, s.customer_id, s.segment_code, s.monetary, t.total_monetary,
       CASE WHEN t.total_monetary <> 0 THEN CAST(s.monetary AS DOUBLE) / CAST(t.total_monetary AS DOUBLE) END AS share
FROM scored s JOIN totals t ON t.customer_id = s.customer_id
"""
