SELECT 'cleaned_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM o
UNION ALL SELECT 'order_quarantine', COUNT(*) FILTER (WHERE order_ts IS NULL) FROM o
