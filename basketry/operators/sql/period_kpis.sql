, j AS (
  SELECT o.order_id, o.customer_id, l.rev
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND CAST(o.order_ts AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
)
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(ROUND(COALESCE(SUM(rev), 0), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM j
