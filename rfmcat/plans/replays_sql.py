"""Reference SQL (DuckDB dialect) for the multi-date jobs of :mod:`rfmcat.plans.runs`.

``multi_run_sql(runs_sql, flat, loaded_before)`` writes the whole
segmentation for a set of run dates as one statement: ``runs_sql`` must
select ``run_date`` and ``prev_run_date`` (NULL for the first run).  The
window's first day of each run is the calendar row whose lag is 750 more
than the run date's.  History comes from the previous run's own output.
"""

_VALID = (
    "strftime(try_strptime(CAST(l.date_id AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(l.date_id AS VARCHAR) "
    "AND l.date_id BETWEEN 19000101 AND 20991231"
)


def _cuts(keys: str, metrics: list[tuple[str, str, list[str]]]) -> str:
    cols = []
    for metric, cast, ps in metrics:
        for p in ps:
            cols.append(
                f"CAST(max(v) FILTER (WHERE metric = '{metric}' AND pos = greatest(ceil({p} * n), 1)) AS {cast}) AS {metric}_p{p[2:]}"
            )
    return ",\n    ".join(cols)


def multi_run_sql(runs_sql: str, flat: bool, loaded_before: str | None = None, loaded_by_then: bool = False) -> str:
    levels = "b.type_id = 1" if flat else "TRUE"
    known = "" if flat else "AND l.product_item_id IN (SELECT item_id FROM product_dim WHERE item_id IS NOT NULL)"
    loaded = f"AND l.loaded_at < TIMESTAMPTZ '{loaded_before}'" if loaded_before else ""
    if loaded_by_then:
        loaded = "AND l.loaded_at < CAST(w.run_date + INTERVAL 1 DAY AS TIMESTAMPTZ)"
    cut_metrics = [("frequency", "BIGINT", ["0.50", "0.75", "0.87", "0.98"]), ("monetary", "DECIMAL(28,4)", ["0.50", "0.75", "0.87", "0.98"])]
    if flat:
        cut_metrics = [("recency", "INTEGER", ["0.02", "0.13", "0.25", "0.50"])] + cut_metrics
        recency_band = (
            "CASE WHEN recency <= recency_p02 THEN 10 WHEN recency <= recency_p13 THEN 20 "
            "WHEN recency <= recency_p25 THEN 30 WHEN recency <= recency_p50 THEN 40 ELSE 50 END"
        )
        long_recency = "SELECT run_date, type_id, category_id, 'recency' AS metric, CAST(recency AS DECIMAL(28,4)) AS v FROM eligible UNION ALL "
    else:
        recency_band = (
            "CASE WHEN recency <= 30 THEN 10 WHEN recency <= 60 THEN 20 WHEN recency <= 90 THEN 30 "
            "WHEN recency <= 120 THEN 40 ELSE 50 END"
        )
        long_recency = ""
    prev_cols = "p.segment_code AS prev_segment_code"
    if not flat:
        prev_cols += ", p.recency_band AS prev_recency_band, p.frequency_band AS prev_frequency_band, p.monetary_band AS prev_monetary_band"
    type_col = "" if flat else "CAST(s.type_id AS INTEGER) AS type_id, "
    return f"""
WITH runs AS ({runs_sql}),
run_window AS (
  SELECT r.run_date, r.prev_run_date,
         CAST(strftime(r.run_date, '%Y%m%d') AS INTEGER) AS run_key,
         (SELECT c2.date_id FROM calendar_dim c1 JOIN calendar_dim c2 ON c2.day_lag = c1.day_lag + 750
          WHERE c1.calendar_date = r.run_date) AS cutoff_key
  FROM runs r
),
bridge AS (
  SELECT DISTINCT item_id, 1 AS type_id, level1_id AS category_id FROM product_dim WHERE item_id IS NOT NULL AND level1_id IS NOT NULL
  UNION SELECT DISTINCT item_id, 2, level2_id FROM product_dim WHERE item_id IS NOT NULL AND level2_id IS NOT NULL
  UNION SELECT DISTINCT item_id, 3, leaf_id FROM product_dim WHERE item_id IS NOT NULL AND leaf_id IS NOT NULL
),
lines AS (
  SELECT w.run_date, l.*, CAST(try_strptime(CAST(l.date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM order_lines l JOIN run_window w ON l.date_id >= w.cutoff_key AND l.date_id <= w.run_key
  WHERE l.order_status = 4 AND {_VALID} {known} {loaded}
),
metrics AS (
  SELECT l.run_date, b.type_id, b.category_id, l.customer_id,
         CAST(date_diff('day', max(l.d), l.run_date) AS INTEGER) AS recency,
         count(DISTINCT l.order_id) AS frequency,
         CAST(sum(l.nmv) AS DECIMAL(28,4)) AS monetary
  FROM lines l JOIN bridge b ON b.item_id = l.item_id AND {levels}
  GROUP BY l.run_date, b.type_id, b.category_id, l.customer_id
),
eligible AS (SELECT * FROM metrics WHERE frequency >= 2 AND recency <= 369),
long AS (
  {long_recency}SELECT run_date, type_id, category_id, 'frequency' AS metric, CAST(frequency AS DECIMAL(28,4)) AS v FROM eligible
  UNION ALL SELECT run_date, type_id, category_id, 'monetary', monetary FROM eligible
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, type_id, category_id, metric ORDER BY v) AS pos,
         count(*) OVER (PARTITION BY run_date, type_id, category_id, metric) AS n
  FROM long WHERE v IS NOT NULL
),
cuts AS (
  SELECT g.run_date, g.type_id, g.category_id,
    {_cuts("", cut_metrics)}
  FROM (SELECT DISTINCT run_date, type_id, category_id FROM eligible) g
  LEFT JOIN ranked r ON r.run_date = g.run_date AND r.type_id = g.type_id AND r.category_id = g.category_id
  GROUP BY g.run_date, g.type_id, g.category_id
),
banded AS (
  SELECT e.*,
    {recency_band} AS recency_band,
    CASE WHEN frequency <= frequency_p50 THEN 10 WHEN frequency <= frequency_p75 THEN 20
         WHEN frequency <= frequency_p87 THEN 30 WHEN frequency <= frequency_p98 THEN 40 ELSE 50 END AS frequency_band,
    CASE WHEN monetary <= monetary_p50 THEN 10 WHEN monetary <= monetary_p75 THEN 20
         WHEN monetary <= monetary_p87 THEN 30 WHEN monetary <= monetary_p98 THEN 40 ELSE 50 END AS monetary_band
  FROM eligible e JOIN cuts c ON c.run_date = e.run_date AND c.type_id = e.type_id AND c.category_id = e.category_id
),
scored AS (
  SELECT b.*, CAST(CASE WHEN concat_ws('', rs.score, fs.score, ms.score) = '' THEN '0'
                        ELSE concat_ws('', rs.score, fs.score, ms.score) END AS INTEGER) AS segment_code
  FROM banded b
  JOIN recency_scores rs ON rs.band_id = b.recency_band
  JOIN frequency_scores fs ON fs.band_id = b.frequency_band
  JOIN monetary_scores ms ON ms.band_id = b.monetary_band
),
snapshots AS (
  SELECT CAST(strftime(s.run_date, '%Y%m%d') AS INTEGER) AS date_id, {type_col}s.category_id, s.customer_id,
         s.recency, s.frequency, s.monetary, s.recency_band, s.frequency_band, s.monetary_band, s.segment_code,
         {prev_cols}
  FROM scored s
  JOIN run_window w ON w.run_date = s.run_date
  LEFT JOIN scored p ON p.run_date = w.prev_run_date AND p.type_id = s.type_id
       AND p.category_id = s.category_id AND p.customer_id = s.customer_id
)
"""


_TODAY = "(SELECT calendar_date FROM calendar_dim WHERE day_lag = 0)"

LAST_7_DAYS = f"""
SELECT CAST({_TODAY} - CAST(i AS INTEGER) AS DATE) AS run_date,
       CASE WHEN i < 6 THEN CAST({_TODAY} - CAST(i + 1 AS INTEGER) AS DATE) END AS prev_run_date
FROM range(0, 7) t(i)
"""

_LAST_30_DAYS = f"""
SELECT CAST({_TODAY} - CAST(i AS INTEGER) AS DATE) AS run_date,
       CASE WHEN i < 29 THEN CAST({_TODAY} - CAST(i + 1 AS INTEGER) AS DATE) END AS prev_run_date
FROM range(0, 30) t(i)
"""

_LAST_12_MONTH_ENDS = f"""
SELECT CAST(last_day({_TODAY} - to_months(CAST(i AS INTEGER))) AS DATE) AS run_date,
       CASE WHEN i < 11 THEN CAST(last_day({_TODAY} - to_months(CAST(i + 1 AS INTEGER))) AS DATE) END AS prev_run_date
FROM range(0, 12) t(i)
"""

_QUARTER_BACK = f"SELECT CAST(last_day({_TODAY} - INTERVAL 3 MONTH) AS DATE) AS run_date, CAST(NULL AS DATE) AS prev_run_date"

RFM_FLAT_DAILY_REPLAY = multi_run_sql(LAST_7_DAYS, flat=True) + "SELECT * FROM snapshots"

RFM_HIERARCHY_DAILY_REPLAY = multi_run_sql(LAST_7_DAYS, flat=False) + "SELECT * FROM snapshots"

RFM_FLAT_MONTHLY_BACKFILL = multi_run_sql(_LAST_12_MONTH_ENDS, flat=True) + "SELECT * FROM snapshots"

RFM_FLAT_POINT_IN_TIME = (
    multi_run_sql(_QUARTER_BACK, flat=True, loaded_before="2026-04-01 00:00:00+00") + "SELECT * FROM snapshots"
)

SEGMENT_TENURE = multi_run_sql(_LAST_30_DAYS, flat=True) + """,
numbered AS (
  SELECT date_id, category_id, customer_id, segment_code,
         dense_rank() OVER (ORDER BY date_id) AS pos FROM (SELECT DISTINCT date_id, category_id, customer_id, segment_code FROM snapshots)
),
last_run AS (SELECT * FROM numbered WHERE pos = 30 AND customer_id IS NOT NULL),
streak AS (
  SELECT l.category_id, l.customer_id, l.segment_code,
         (SELECT min(k) - 1 FROM range(1, 32) t(k)
          WHERE NOT EXISTS (SELECT 1 FROM numbered n WHERE n.category_id = l.category_id AND n.customer_id = l.customer_id
                            AND n.segment_code = l.segment_code AND n.pos = 31 - k)) AS tenure_days
  FROM last_run l
)
SELECT category_id, customer_id, segment_code, CAST(tenure_days AS INTEGER) AS tenure_days FROM streak
"""

DAILY_CODE_STABILITY = multi_run_sql(LAST_7_DAYS, flat=True) + """,
numbered_days AS (
  SELECT CAST(strftime(run_date, '%Y%m%d') AS INTEGER) AS date_id, lead(CAST(strftime(run_date, '%Y%m%d') AS INTEGER)) OVER (ORDER BY run_date) AS next_id
  FROM runs
)
SELECT d.next_id AS date_id, b.category_id, count(*) AS customers,
       count(*) FILTER (WHERE n.segment_code = b.segment_code) AS unchanged,
       CAST(count(*) FILTER (WHERE n.segment_code = b.segment_code) AS DOUBLE) / count(*) AS unchanged_share
FROM snapshots b JOIN numbered_days d ON d.date_id = b.date_id AND d.next_id IS NOT NULL
LEFT JOIN snapshots n ON n.date_id = d.next_id AND n.category_id = b.category_id AND n.customer_id = b.customer_id
WHERE b.customer_id IS NOT NULL GROUP BY d.next_id, b.category_id
"""

SEGMENT_VALUE_TREND = multi_run_sql(_LAST_12_MONTH_ENDS, flat=True) + """
SELECT date_id, category_id, segment_code, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,4)) AS spend
FROM snapshots GROUP BY date_id, category_id, segment_code
"""

REACTIVATED_CUSTOMERS = multi_run_sql(_LAST_12_MONTH_ENDS, flat=True) + """,
numbered AS (
  SELECT s.date_id, s.category_id, s.customer_id, s.segment_code, r.pos
  FROM snapshots s
  JOIN (SELECT CAST(strftime(run_date, '%Y%m%d') AS INTEGER) AS date_id, row_number() OVER (ORDER BY run_date) AS pos FROM runs) r
    ON r.date_id = s.date_id
  WHERE s.customer_id IS NOT NULL
),
seen AS (
  SELECT *, lag(pos) OVER (PARTITION BY category_id, customer_id ORDER BY pos) AS last_pos,
            lag(date_id) OVER (PARTITION BY category_id, customer_id ORDER BY pos) AS last_seen_date_id
  FROM numbered
)
SELECT date_id, category_id, customer_id, segment_code, last_seen_date_id,
       CAST(pos - last_pos - 1 AS INTEGER) AS runs_missed
FROM seen WHERE last_pos < pos - 1
"""
