, g AS (
  SELECT p.product_name, SUM(l.quantity) AS total_qty
  FROM o JOIN l USING (order_id) JOIN p USING (product_id)
  WHERE l.quantity > 0 AND CAST(o.order_ts AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_qty DESC, product_name) AS INTEGER) AS rank,
       product_name, CAST(total_qty AS BIGINT) AS total_qty
FROM g ORDER BY total_qty DESC, product_name LIMIT 3
