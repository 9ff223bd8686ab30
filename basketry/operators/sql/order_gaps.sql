, k AS (
  SELECT order_id, customer_id, order_ts AS order_date,
         LAG(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts NULLS FIRST, order_id) AS previous_order_date
  FROM o WHERE customer_id <> 'UNKNOWN'
),
g AS (
  SELECT *, epoch_us(order_date) - epoch_us(previous_order_date) AS gap_us FROM k
),
f AS (
  SELECT customer_id, CASE WHEN AVG(gap_us / 86400000000.0) > 30 THEN 'At Risk' ELSE 'Active' END AS status_flag
  FROM g GROUP BY customer_id
)
SELECT order_id, customer_id, order_date, previous_order_date,
       CAST(ROUND(CAST(gap_us AS DECIMAL(38,6)) / 86400000000, 1) AS DOUBLE) AS days_gap, status_flag
FROM g JOIN f USING (customer_id)
