, j AS (
  SELECT date_trunc('month', o.order_ts) AS m, o.order_id, o.customer_id, l.rev
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND o.order_ts IS NOT NULL
),
k AS (
  SELECT m, COUNT(DISTINCT order_id) AS o_, COALESCE(SUM(rev), 0) AS r_, COUNT(DISTINCT customer_id) AS c_
  FROM j GROUP BY m
)
SELECT strftime(k.m, '%Y-%m') AS month, CAST(k.o_ AS BIGINT) AS total_orders,
       CAST(ROUND(k.r_, 2) AS DECIMAL(38,2)) AS total_revenue, CAST(k.c_ AS BIGINT) AS unique_customers,
       CAST(COALESCE(q.o_, 0) AS BIGINT) AS previous_orders,
       CAST(ROUND(COALESCE(q.r_, 0), 2) AS DECIMAL(38,2)) AS previous_revenue,
       CAST(COALESCE(q.c_, 0) AS BIGINT) AS previous_customers,
       CASE WHEN q.o_ > 0 THEN CAST(ROUND(CAST(k.o_ - q.o_ AS DECIMAL(38,6)) * 100 / q.o_, 1) AS DOUBLE) ELSE 0.0 END AS orders_change_percent,
       CASE WHEN q.r_ > 0 THEN CAST(ROUND((k.r_ - q.r_) * 100 / q.r_, 1) AS DOUBLE) ELSE 0.0 END AS revenue_change_percent,
       CASE WHEN q.c_ > 0 THEN CAST(ROUND(CAST(k.c_ - q.c_ AS DECIMAL(38,6)) * 100 / q.c_, 1) AS DOUBLE) ELSE 0.0 END AS customers_change_percent
FROM k LEFT JOIN k q ON q.m = k.m - INTERVAL 1 MONTH
