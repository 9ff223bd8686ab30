, t AS (
  SELECT o.customer_id, SUM(l.rev) AS total_value
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND o.customer_id <> 'UNKNOWN'
  GROUP BY 1
),
q AS (
  SELECT customer_id, total_value,
         ['Platinum', 'Gold', 'Silver', 'Bronze'][NTILE(4) OVER (ORDER BY total_value DESC NULLS LAST, customer_id)] AS quartile_label
  FROM t
),
b AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS orders, MIN(order_ts) AS first_ts, MAX(order_ts) AS last_ts,
         COUNT(order_ts) AS timed
  FROM o WHERE customer_id <> 'UNKNOWN' GROUP BY 1
),
r AS (
  SELECT o.customer_id, SUM(CASE WHEN l.quantity < 0 THEN -l.quantity ELSE 0 END) AS returned
  FROM o JOIN l USING (order_id) WHERE o.customer_id <> 'UNKNOWN' GROUP BY 1
)
SELECT b.customer_id, CAST(b.orders AS BIGINT) AS orders, b.first_ts AS first_order_ts, b.last_ts AS last_order_ts,
       CAST(ROUND(q.total_value, 2) AS DECIMAL(38,2)) AS lifetime_revenue, q.quartile_label,
       CASE WHEN b.timed >= 2 AND (epoch_us(b.last_ts) - epoch_us(b.first_ts)) / 86400000000.0 / (b.timed - 1) > 30
            THEN 'At Risk' ELSE 'Active' END AS status_flag,
       CAST(COALESCE(r.returned, 0) AS BIGINT) AS returned_units
FROM b LEFT JOIN q USING (customer_id) LEFT JOIN r USING (customer_id)
