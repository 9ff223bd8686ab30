, g AS (
  SELECT a.customer_id, a.customer_name, CAST(ROUND(SUM(l.rev), 2) AS DECIMAL(38,2)) AS total_order_value
  FROM o JOIN l USING (order_id) JOIN accounts a ON a.customer_id = o.customer_id
  WHERE l.quantity > 0 AND o.customer_id <> 'UNKNOWN'
  GROUP BY a.customer_id, a.customer_name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_order_value DESC NULLS LAST, customer_id, customer_name) AS INTEGER) AS rank,
       customer_id, customer_name, total_order_value
FROM g
ORDER BY total_order_value DESC NULLS LAST, customer_id, customer_name
LIMIT 10
