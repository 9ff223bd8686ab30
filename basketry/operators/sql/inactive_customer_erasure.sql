, active AS (
  SELECT customer_id FROM accounts WHERE registration_date >= DATE '2025-01-01'
  UNION SELECT customer_id FROM store_purchases WHERE purchased_at >= TIMESTAMP '2025-01-01'
  UNION SELECT customer_id FROM o WHERE order_ts IS NULL OR order_ts >= TIMESTAMP '2025-01-01'
),
inactive AS (
  SELECT customer_id
  FROM (SELECT customer_id FROM accounts UNION SELECT customer_id FROM shop_orders
        UNION SELECT customer_id FROM store_purchases)
  WHERE customer_id NOT IN ('', 'UNKNOWN') AND customer_id NOT IN (SELECT customer_id FROM active WHERE customer_id IS NOT NULL)
),
counts AS (
  SELECT 'accounts' AS table_name, COUNT(*) AS n, COUNT(i.customer_id) AS gone
  FROM accounts LEFT JOIN inactive i USING (customer_id)
  UNION ALL SELECT 'shop_orders', COUNT(*), COUNT(i.customer_id) FROM shop_orders LEFT JOIN inactive i USING (customer_id)
  UNION ALL SELECT 'store_purchases', COUNT(*), COUNT(i.customer_id)
  FROM store_purchases LEFT JOIN inactive i USING (customer_id)
)
SELECT table_name, n AS rows_before, CASE WHEN table_name = 'accounts' THEN n - gone ELSE n END AS rows_after,
       gone AS rows_erased
FROM counts
