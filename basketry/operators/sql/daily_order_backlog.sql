, changes AS (
  SELECT DISTINCT order_id, upper(status) AS status, updated_at,
         COALESCE(list_position(['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'], upper(status)), 0) AS place
  FROM status_updates
),
held AS (
  SELECT order_id, status, updated_at,
         lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, place, status) AS replaced_at
  FROM changes
),
days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)
),
regions AS (SELECT order_id, max(region_code) AS region_code FROM shop_orders GROUP BY order_id)
SELECT day, region_code, status, COUNT(*) AS orders
FROM days JOIN held ON updated_at < day + 1 AND (replaced_at IS NULL OR replaced_at >= day + 1)
     LEFT JOIN regions USING (order_id)
WHERE status IN ('PLACED', 'SHIPPED')
GROUP BY day, region_code, status
