, c AS (
  SELECT 'accounts' AS table_name, (SELECT COUNT(*) FROM accounts) AS rows_in,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)) AS rows_out
  UNION ALL
  SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL
  SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL
  SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines))
  UNION ALL
  SELECT 'status_updates', (SELECT COUNT(*) FROM status_updates),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM status_updates))
)
SELECT table_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
       CAST(rows_in - rows_out AS BIGINT) AS repeats_removed
FROM c
