"""Reference SQL (DuckDB dialect) for the tables of :mod:`rfmcat.plans.campaigns`."""

_DAY = "CAST(try_strptime(CAST({0}.date_id AS VARCHAR), '%Y%m%d') AS DATE)"
_TODAY = "(SELECT calendar_date FROM calendar_dim WHERE day_lag = 0)"
_PURCHASES = f"""purchases AS (
  SELECT b.category_id, l.customer_id, {_DAY.format("l")} AS day, l.nmv
  FROM order_lines l JOIN (SELECT DISTINCT item_id, level1_id AS category_id FROM product_dim) b ON b.item_id = l.item_id
  WHERE l.order_status = 4 AND l.date_id BETWEEN 19000101 AND 20991231 AND {_DAY.format("l")} <= {_TODAY}
)"""

CAMPAIGN_RESPONSE = f"""
WITH {_PURCHASES},
contacts AS (
  SELECT DISTINCT campaign_id, category_id, customer_id, nullif(lower(trim(channel, ' ' || chr(9) || chr(10) || chr(13) || chr(160))), '') AS channel,
         {_DAY.format("c")} AS day
  FROM campaign_contacts c
  WHERE campaign_id IS NOT NULL AND category_id IS NOT NULL AND customer_id IS NOT NULL
    AND date_id BETWEEN 19000101 AND 20991231 AND {_DAY.format("c")} IS NOT NULL
),
members AS (
  SELECT campaign_id, category_id, customer_id, channel, min(day) AS day0 FROM contacts c
  WHERE channel IS DISTINCT FROM 'none' OR NOT EXISTS (
    SELECT 1 FROM contacts o WHERE o.campaign_id = c.campaign_id AND o.category_id = c.category_id
      AND o.customer_id = c.customer_id AND o.channel IS DISTINCT FROM 'none')
  GROUP BY ALL
),
outcomes AS (
  SELECT m.*, count(p.day) AS bought, sum(p.nmv) AS spend
  FROM members m LEFT JOIN purchases p ON p.category_id = m.category_id AND p.customer_id = m.customer_id AND p.day BETWEEN m.day0 AND m.day0 + 29
  GROUP BY ALL
),
rates AS (
  SELECT campaign_id, category_id, channel, count(*) AS customers, count(*) FILTER (WHERE bought > 0) AS buyers,
         CAST(coalesce(sum(spend), 0) AS DECIMAL(28,4)) AS spend, count(*) FILTER (WHERE bought > 0) / count(*) AS response_rate
  FROM outcomes GROUP BY ALL
)
SELECT r.*, h.response_rate AS held_back_rate
FROM rates r LEFT JOIN rates h ON h.campaign_id = r.campaign_id AND h.category_id = r.category_id AND h.channel = 'none'"""
