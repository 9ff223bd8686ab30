, d AS (
  SELECT CAST(order_ts AS DATE) AS order_day, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers
  FROM o WHERE order_ts IS NOT NULL GROUP BY 1
),
s AS (
  SELECT CAST(o.order_ts AS DATE) AS order_day,
         SUM(CASE WHEN l.quantity > 0 THEN l.rev END) AS revenue,
         SUM(CASE WHEN l.quantity > 0 THEN l.quantity ELSE 0 END) AS sold,
         SUM(CASE WHEN l.quantity < 0 THEN -l.quantity ELSE 0 END) AS returned
  FROM o JOIN l USING (order_id) WHERE o.order_ts IS NOT NULL GROUP BY 1
)
SELECT d.order_day, CAST(d.orders AS BIGINT) AS orders, CAST(d.customers AS BIGINT) AS customers,
       CAST(ROUND(COALESCE(s.revenue, 0), 2) AS DECIMAL(38,2)) AS purchase_revenue,
       CAST(COALESCE(s.sold, 0) AS BIGINT) AS units_sold, CAST(COALESCE(s.returned, 0) AS BIGINT) AS units_returned
FROM d LEFT JOIN s USING (order_day)
