"""Reference SQL (DuckDB dialect) for the segmentation-stage queries.

Each constant states what the query of the same name in
:mod:`rfmcat.plans.segments` returns, written independently as plain SQL
over the input tables registered as views under their table names.  The
tests run both and compare the results.  Percentiles are written as the
value at row number ceil(p * n), which is their definition.
"""

_VALID_KEY = (
    "strftime(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST({c} AS VARCHAR) "
    "AND {c} BETWEEN 19000101 AND 20991231"
)

PRELUDE = """
WITH params AS (
  SELECT (SELECT calendar_date FROM calendar_dim WHERE day_lag = 0) AS run_date,
         CAST(strftime((SELECT calendar_date FROM calendar_dim WHERE day_lag = 0), '%Y%m%d') AS INTEGER) AS run_key,
         (SELECT date_id FROM calendar_dim WHERE day_lag = 750) AS cutoff_key
),
window_lines AS (
  SELECT l.*, CAST(try_strptime(CAST(l.date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM order_lines l
  WHERE l.order_status = 4
    AND l.date_id >= (SELECT cutoff_key FROM params)
    AND l.date_id <= (SELECT run_key FROM params)
    AND """ + _VALID_KEY.format(c="l.date_id") + """
),
known_lines AS (
  SELECT * FROM window_lines WHERE product_item_id IN (SELECT item_id FROM product_dim WHERE item_id IS NOT NULL)
),
bridge AS (
  SELECT DISTINCT item_id, 1 AS type_id, level1_id AS category_id FROM product_dim WHERE item_id IS NOT NULL AND level1_id IS NOT NULL
  UNION SELECT DISTINCT item_id, 2, level2_id FROM product_dim WHERE item_id IS NOT NULL AND level2_id IS NOT NULL
  UNION SELECT DISTINCT item_id, 3, leaf_id FROM product_dim WHERE item_id IS NOT NULL AND leaf_id IS NOT NULL
),
flat_metrics AS (
  SELECT b.category_id, l.customer_id,
         CAST(date_diff('day', max(l.d), (SELECT run_date FROM params)) AS INTEGER) AS recency,
         count(DISTINCT l.order_id) AS frequency,
         CAST(sum(l.nmv) AS DECIMAL(28,4)) AS monetary
  FROM window_lines l JOIN bridge b ON b.item_id = l.item_id AND b.type_id = 1
  GROUP BY b.category_id, l.customer_id
),
flat_eligible AS (SELECT * FROM flat_metrics WHERE frequency >= 2 AND recency <= 369),
flat_long AS (
  SELECT category_id, 'recency' AS metric, CAST(recency AS DECIMAL(28,4)) AS v FROM flat_eligible
  UNION ALL SELECT category_id, 'frequency', CAST(frequency AS DECIMAL(28,4)) FROM flat_eligible
  UNION ALL SELECT category_id, 'monetary', monetary FROM flat_eligible
),
flat_ranked AS (
  SELECT category_id, metric, v,
         row_number() OVER (PARTITION BY category_id, metric ORDER BY v) AS pos,
         count(*) OVER (PARTITION BY category_id, metric) AS n
  FROM flat_long WHERE v IS NOT NULL
),
flat_cuts AS (
  SELECT c.category_id,
    CAST(max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.02 * n), 1)) AS INTEGER) AS recency_p02,
    CAST(max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.13 * n), 1)) AS INTEGER) AS recency_p13,
    CAST(max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.25 * n), 1)) AS INTEGER) AS recency_p25,
    CAST(max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.50 * n), 1)) AS INTEGER) AS recency_p50,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.50 * n), 1)) AS BIGINT) AS frequency_p50,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.75 * n), 1)) AS BIGINT) AS frequency_p75,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.87 * n), 1)) AS BIGINT) AS frequency_p87,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.98 * n), 1)) AS BIGINT) AS frequency_p98,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.50 * n), 1)) AS DECIMAL(28,4)) AS monetary_p50,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.75 * n), 1)) AS DECIMAL(28,4)) AS monetary_p75,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.87 * n), 1)) AS DECIMAL(28,4)) AS monetary_p87,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.98 * n), 1)) AS DECIMAL(28,4)) AS monetary_p98
  FROM (SELECT DISTINCT category_id FROM flat_eligible) c LEFT JOIN flat_ranked r ON r.category_id = c.category_id
  GROUP BY c.category_id
),
flat_banded AS (
  SELECT e.*,
    CASE WHEN recency <= recency_p02 THEN 10 WHEN recency <= recency_p13 THEN 20
         WHEN recency <= recency_p25 THEN 30 WHEN recency <= recency_p50 THEN 40 ELSE 50 END AS recency_band,
    CASE WHEN frequency <= frequency_p50 THEN 10 WHEN frequency <= frequency_p75 THEN 20
         WHEN frequency <= frequency_p87 THEN 30 WHEN frequency <= frequency_p98 THEN 40 ELSE 50 END AS frequency_band,
    CASE WHEN monetary <= monetary_p50 THEN 10 WHEN monetary <= monetary_p75 THEN 20
         WHEN monetary <= monetary_p87 THEN 30 WHEN monetary <= monetary_p98 THEN 40 ELSE 50 END AS monetary_band
  FROM flat_eligible e JOIN flat_cuts c ON c.category_id = e.category_id
),
flat_scored AS (
  SELECT b.category_id, b.customer_id, b.recency, b.frequency, b.monetary,
         b.recency_band, b.frequency_band, b.monetary_band,
         CAST(CASE WHEN concat_ws('', rs.score, fs.score, ms.score) = '' THEN '0'
                   ELSE concat_ws('', rs.score, fs.score, ms.score) END AS INTEGER) AS segment_code
  FROM flat_banded b
  JOIN recency_scores rs ON rs.band_id = b.recency_band
  JOIN frequency_scores fs ON fs.band_id = b.frequency_band
  JOIN monetary_scores ms ON ms.band_id = b.monetary_band
),
detail_metrics AS (
  SELECT b.type_id, b.category_id, l.customer_id,
         CAST(date_diff('day', max(l.d), (SELECT run_date FROM params)) AS INTEGER) AS recency,
         count(DISTINCT l.order_id) AS frequency,
         CAST(sum(l.nmv) AS DECIMAL(28,4)) AS monetary
  FROM known_lines l JOIN bridge b ON b.item_id = l.item_id
  GROUP BY b.type_id, b.category_id, l.customer_id
),
detail_eligible AS (SELECT * FROM detail_metrics WHERE frequency >= 2 AND recency <= 369),
detail_long AS (
  SELECT type_id, category_id, 'frequency' AS metric, CAST(frequency AS DECIMAL(28,4)) AS v FROM detail_eligible
  UNION ALL SELECT type_id, category_id, 'monetary', monetary FROM detail_eligible
),
detail_ranked AS (
  SELECT type_id, category_id, metric, v,
         row_number() OVER (PARTITION BY type_id, category_id, metric ORDER BY v) AS pos,
         count(*) OVER (PARTITION BY type_id, category_id, metric) AS n
  FROM detail_long WHERE v IS NOT NULL
),
detail_cuts AS (
  SELECT c.type_id, c.category_id,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.50 * n), 1)) AS BIGINT) AS frequency_p50,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.75 * n), 1)) AS BIGINT) AS frequency_p75,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.87 * n), 1)) AS BIGINT) AS frequency_p87,
    CAST(max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.98 * n), 1)) AS BIGINT) AS frequency_p98,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.50 * n), 1)) AS DECIMAL(28,4)) AS monetary_p50,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.75 * n), 1)) AS DECIMAL(28,4)) AS monetary_p75,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.87 * n), 1)) AS DECIMAL(28,4)) AS monetary_p87,
    CAST(max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.98 * n), 1)) AS DECIMAL(28,4)) AS monetary_p98
  FROM (SELECT DISTINCT type_id, category_id FROM detail_eligible) c
  LEFT JOIN detail_ranked r ON r.type_id = c.type_id AND r.category_id = c.category_id
  GROUP BY c.type_id, c.category_id
),
detail_banded AS (
  SELECT e.*,
    CASE WHEN recency <= 30 THEN 10 WHEN recency <= 60 THEN 20 WHEN recency <= 90 THEN 30
         WHEN recency <= 120 THEN 40 ELSE 50 END AS recency_band,
    CASE WHEN frequency <= frequency_p50 THEN 10 WHEN frequency <= frequency_p75 THEN 20
         WHEN frequency <= frequency_p87 THEN 30 WHEN frequency <= frequency_p98 THEN 40 ELSE 50 END AS frequency_band,
    CASE WHEN monetary <= monetary_p50 THEN 10 WHEN monetary <= monetary_p75 THEN 20
         WHEN monetary <= monetary_p87 THEN 30 WHEN monetary <= monetary_p98 THEN 40 ELSE 50 END AS monetary_band
  FROM detail_eligible e JOIN detail_cuts c ON c.type_id = e.type_id AND c.category_id = e.category_id
),
detail_scored AS (
  SELECT b.type_id, b.category_id, b.customer_id, b.recency, b.frequency, b.monetary,
         b.recency_band, b.frequency_band, b.monetary_band,
         CAST(CASE WHEN concat_ws('', rs.score, fs.score, ms.score) = '' THEN '0'
                   ELSE concat_ws('', rs.score, fs.score, ms.score) END AS INTEGER) AS segment_code
  FROM detail_banded b
  JOIN recency_scores rs ON rs.band_id = b.recency_band
  JOIN frequency_scores fs ON fs.band_id = b.frequency_band
  JOIN monetary_scores ms ON ms.band_id = b.monetary_band
)
"""

LOOKBACK_CUTOFF = "SELECT date_id AS cutoff_date_id FROM calendar_dim WHERE day_lag = 750"

BAND_SCORES = """
SELECT 'recency' AS metric, band_id, score FROM recency_scores
UNION ALL SELECT 'frequency', band_id, score FROM frequency_scores
UNION ALL SELECT 'monetary', band_id, score FROM monetary_scores
"""

COMPLETED_WINDOW_LINES = PRELUDE + """
SELECT customer_id, order_id, item_id, product_item_id, date_id, nmv, order_status, loaded_at FROM window_lines
"""

KNOWN_PRODUCT_LINES = PRELUDE + """
SELECT customer_id, order_id, item_id, product_item_id, date_id, nmv, order_status, loaded_at FROM known_lines
"""

PRODUCT_BRIDGE = PRELUDE + "SELECT item_id, CAST(type_id AS INTEGER) AS type_id, category_id FROM bridge"

CATEGORIZED_LINES = PRELUDE + """
SELECT b.category_id, l.customer_id, l.order_id, l.item_id, l.date_id, l.nmv
FROM window_lines l JOIN bridge b ON b.item_id = l.item_id AND b.type_id = 1
"""

CATEGORY_METRICS = PRELUDE + "SELECT * FROM flat_metrics"

ELIGIBLE_CATEGORY_CUSTOMERS = PRELUDE + "SELECT * FROM flat_eligible"

HIERARCHY_METRICS = PRELUDE + "SELECT CAST(type_id AS INTEGER) AS type_id, category_id, customer_id, recency, frequency, monetary FROM detail_metrics"

ELIGIBLE_HIERARCHY_CUSTOMERS = PRELUDE + "SELECT CAST(type_id AS INTEGER) AS type_id, category_id, customer_id, recency, frequency, monetary FROM detail_eligible"

CATEGORY_CUTS = PRELUDE + "SELECT * FROM flat_cuts"

HIERARCHY_CUTS = PRELUDE + "SELECT * REPLACE (CAST(type_id AS INTEGER) AS type_id) FROM detail_cuts"

METRICS_WITH_CUTS = PRELUDE + """
SELECT e.category_id, e.customer_id, e.recency, e.frequency, e.monetary,
       c.* EXCLUDE (category_id)
FROM flat_eligible e JOIN flat_cuts c ON c.category_id = e.category_id
"""

RECENCY_QUANTILE_BANDS = PRELUDE + "SELECT category_id, customer_id, recency, recency_band FROM flat_banded"

FREQUENCY_BANDS = PRELUDE + "SELECT category_id, customer_id, frequency, frequency_band FROM flat_banded"

MONETARY_BANDS = PRELUDE + "SELECT category_id, customer_id, monetary, monetary_band FROM flat_banded"

RECENCY_FIXED_BANDS = PRELUDE + """
SELECT CAST(type_id AS INTEGER) AS type_id, category_id, customer_id, recency,
       CASE WHEN recency <= 30 THEN 10 WHEN recency <= 60 THEN 20 WHEN recency <= 90 THEN 30
            WHEN recency <= 120 THEN 40 ELSE 50 END AS recency_band
FROM detail_eligible
"""

FLAT_SEGMENT_CODES = PRELUDE + "SELECT * FROM flat_scored"

HIERARCHY_SEGMENT_CODES = PRELUDE + "SELECT * REPLACE (CAST(type_id AS INTEGER) AS type_id) FROM detail_scored"

DISCRETE_PERCENTILE_CUSTOM = PRELUDE + """,
ranked AS (
  SELECT category_id, monetary AS v,
         row_number() OVER (PARTITION BY category_id ORDER BY monetary) AS pos,
         count(*) OVER (PARTITION BY category_id) AS n
  FROM flat_eligible WHERE monetary IS NOT NULL
),
ps AS (SELECT CAST(unnest([0.07, 0.33, 0.90, 0.99]) AS DECIMAL(4,2)) AS p)
SELECT c.category_id, ps.p,
       (SELECT CAST(max(r.v) AS DECIMAL(28,4)) FROM ranked r
        WHERE r.category_id = c.category_id AND r.pos = greatest(ceil(ps.p * r.n), 1)) AS cut
FROM (SELECT DISTINCT category_id FROM flat_eligible) c, ps
"""

STACKED_LEVELS = PRELUDE + """
SELECT DISTINCT CAST(type_id AS INTEGER) AS type_id, category_id AS details_id, -1 AS brand_id, customer_id,
       recency, recency_band, frequency, frequency_band, monetary, monetary_band
FROM detail_scored
"""

RFM_ALL_CATEGORIES = PRELUDE + """,
all_metrics AS (
  SELECT customer_id,
         CAST(date_diff('day', max(d), (SELECT run_date FROM params)) AS INTEGER) AS recency,
         count(DISTINCT order_id) AS frequency,
         CAST(sum(nmv) AS DECIMAL(28,4)) AS monetary
  FROM window_lines GROUP BY customer_id
),
all_eligible AS (SELECT * FROM all_metrics WHERE frequency >= 2 AND recency <= 369),
all_long AS (
  SELECT 'recency' AS metric, CAST(recency AS DECIMAL(28,4)) AS v FROM all_eligible
  UNION ALL SELECT 'frequency', CAST(frequency AS DECIMAL(28,4)) FROM all_eligible
  UNION ALL SELECT 'monetary', monetary FROM all_eligible
),
all_ranked AS (
  SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY v) AS pos, count(*) OVER (PARTITION BY metric) AS n
  FROM all_long WHERE v IS NOT NULL
),
cut AS (
  SELECT
    max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.02 * n), 1)) AS r1,
    max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.13 * n), 1)) AS r2,
    max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.25 * n), 1)) AS r3,
    max(v) FILTER (WHERE metric = 'recency' AND pos = greatest(ceil(0.50 * n), 1)) AS r4,
    max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.50 * n), 1)) AS f1,
    max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.75 * n), 1)) AS f2,
    max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.87 * n), 1)) AS f3,
    max(v) FILTER (WHERE metric = 'frequency' AND pos = greatest(ceil(0.98 * n), 1)) AS f4,
    max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.50 * n), 1)) AS m1,
    max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.75 * n), 1)) AS m2,
    max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.87 * n), 1)) AS m3,
    max(v) FILTER (WHERE metric = 'monetary' AND pos = greatest(ceil(0.98 * n), 1)) AS m4
  FROM all_ranked
),
banded AS (
  SELECT e.*,
    CASE WHEN recency <= r1 THEN 10 WHEN recency <= r2 THEN 20 WHEN recency <= r3 THEN 30 WHEN recency <= r4 THEN 40 ELSE 50 END AS recency_band,
    CASE WHEN frequency <= f1 THEN 10 WHEN frequency <= f2 THEN 20 WHEN frequency <= f3 THEN 30 WHEN frequency <= f4 THEN 40 ELSE 50 END AS frequency_band,
    CASE WHEN monetary <= m1 THEN 10 WHEN monetary <= m2 THEN 20 WHEN monetary <= m3 THEN 30 WHEN monetary <= m4 THEN 40 ELSE 50 END AS monetary_band
  FROM all_eligible e, cut
)
SELECT b.customer_id, b.recency, b.frequency, b.monetary, b.recency_band, b.frequency_band, b.monetary_band,
       CAST(CASE WHEN concat_ws('', rs.score, fs.score, ms.score) = '' THEN '0'
                 ELSE concat_ws('', rs.score, fs.score, ms.score) END AS INTEGER) AS segment_code
FROM banded b
JOIN recency_scores rs ON rs.band_id = b.recency_band
JOIN frequency_scores fs ON fs.band_id = b.frequency_band
JOIN monetary_scores ms ON ms.band_id = b.monetary_band
"""
