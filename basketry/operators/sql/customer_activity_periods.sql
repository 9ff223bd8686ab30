, activities AS (
  SELECT customer_id, order_ts AS moment, 1 AS web
  FROM (SELECT DISTINCT ON (order_id) * FROM o) WHERE order_ts IS NOT NULL
  UNION ALL
  SELECT customer_id, purchased_at, 0 FROM (SELECT DISTINCT ON (purchase_id) * FROM store_purchases)
),
opened AS (
  SELECT *, CASE WHEN moment <= lag(moment) OVER w + INTERVAL 30 DAY THEN 0 ELSE 1 END AS opens
  FROM activities WHERE customer_id NOT IN ('', 'UNKNOWN')
  WINDOW w AS (PARTITION BY customer_id ORDER BY moment)
),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY customer_id ORDER BY moment) AS period FROM opened
),
periods AS (
  SELECT customer_id, CAST(period AS INT) AS period, MIN(moment) AS started_at, MAX(moment) AS ended_at,
         SUM(web) AS web_orders, SUM(1 - web) AS store_purchases
  FROM numbered GROUP BY customer_id, period
)
SELECT *, epoch_us(started_at - lag(ended_at) OVER (PARTITION BY customer_id ORDER BY period)) / 86400000000.0
         AS silent_days
FROM periods
