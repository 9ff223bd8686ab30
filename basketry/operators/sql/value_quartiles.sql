, t AS (
  SELECT o.customer_id, SUM(l.rev) AS total_value
  FROM o JOIN l USING (order_id)
  WHERE l.quantity > 0 AND o.customer_id <> 'UNKNOWN'
  GROUP BY 1
),
q AS (
  SELECT customer_id, total_value,
         CAST(NTILE(4) OVER (ORDER BY total_value DESC NULLS LAST, customer_id) AS INTEGER) AS quartile
  FROM t
)
SELECT customer_id, CAST(ROUND(total_value, 2) AS DECIMAL(38,2)) AS total_value, quartile,
       ['Platinum', 'Gold', 'Silver', 'Bronze'][quartile] AS quartile_label
FROM q
