, v AS (
  SELECT 'accounts' AS table_name, customer_id AS key_value, COUNT(*) AS rows,
         COUNT(DISTINCT (customer_id, customer_name, email, registration_date, customer_type)) AS versions
  FROM accounts GROUP BY 2
  UNION ALL
  SELECT 'products', product_id, COUNT(*),
         COUNT(DISTINCT (product_id, product_name, category, subcategory, cost_price)) FROM products GROUP BY 2
  UNION ALL
  SELECT 'shop_orders', order_id, COUNT(*),
         COUNT(DISTINCT (order_id, customer_id, order_date, status, region_code)) FROM shop_orders GROUP BY 2
  UNION ALL
  SELECT 'order_lines', item_id, COUNT(*),
         COUNT(DISTINCT (item_id, order_id, product_id, quantity, unit_price, discount_percent)) FROM order_lines GROUP BY 2
)
SELECT table_name, key_value, CAST(rows AS BIGINT) AS rows, CAST(versions AS BIGINT) AS versions
FROM v WHERE versions >= 2
