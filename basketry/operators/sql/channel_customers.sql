, orders AS (SELECT DISTINCT ON (order_id) order_id, customer_id FROM o WHERE customer_id <> 'UNKNOWN'),
units AS (
  SELECT order_id, SUM(quantity) AS units
  FROM (SELECT DISTINCT ON (item_id) order_id, quantity FROM order_lines WHERE quantity > 0) GROUP BY order_id
),
web AS (
  SELECT customer_id, COUNT(*) AS web_orders, COALESCE(SUM(units), 0) AS web_units
  FROM orders LEFT JOIN units USING (order_id) GROUP BY customer_id
),
store AS (
  SELECT customer_id, COUNT(*) AS store_purchases, SUM(quantity) AS store_units
  FROM (SELECT DISTINCT ON (purchase_id) * FROM store_purchases)
  WHERE customer_id NOT IN ('', 'UNKNOWN') GROUP BY customer_id
)
SELECT COALESCE(w.customer_id, s.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'web' WHEN w.customer_id IS NULL THEN 'store' ELSE 'both' END AS channel,
       COALESCE(web_orders, 0) AS web_orders, COALESCE(web_units, 0) AS web_units,
       COALESCE(store_purchases, 0) AS store_purchases, COALESCE(store_units, 0) AS store_units
FROM web w FULL JOIN store s ON w.customer_id = s.customer_id
