, lines AS (
  SELECT DISTINCT ON (item_id) order_id, COALESCE(rev, 0) AS value FROM l WHERE quantity > 0
),
orders AS (
  SELECT DISTINCT ON (order_id) order_id, region_code, CAST(order_ts AS DATE) AS day FROM o
),
sales AS (
  SELECT region_code, day, SUM(value) AS sold
  FROM lines JOIN orders USING (order_id) WHERE day IS NOT NULL GROUP BY region_code, day
),
days AS (
  SELECT region_code, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT region_code FROM sales), range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)
),
sums AS (
  SELECT d.region_code, d.day,
         COALESCE(SUM(sold) FILTER (WHERE s.day > d.day - 28), 0) AS now,
         COALESCE(SUM(sold) FILTER (WHERE s.day <= d.day - 28), 0) AS before
  FROM days d LEFT JOIN sales s
    ON s.region_code IS NOT DISTINCT FROM d.region_code AND s.day BETWEEN d.day - 55 AND d.day
  GROUP BY d.region_code, d.day
)
SELECT region_code, day, round(now, 2) AS revenue, round(before, 2) AS previous_revenue,
       CASE WHEN before > 0 THEN round(CAST((now - before) * 100 AS DOUBLE) / CAST(before AS DOUBLE), 1) ELSE 0.0 END
         AS change_percent
FROM sums
