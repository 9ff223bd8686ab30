, g AS (
  SELECT order_id,
         MIN(updated_at) FILTER (WHERE upper(status) = 'PLACED') AS placed_at,
         MIN(updated_at) FILTER (WHERE upper(status) = 'SHIPPED') AS shipped_at,
         MIN(updated_at) FILTER (WHERE upper(status) = 'DELIVERED') AS delivered_at
  FROM status_updates GROUP BY 1
)
SELECT order_id, placed_at, shipped_at, delivered_at,
       (epoch_us(shipped_at) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_ship,
       (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0 AS hours_to_deliver
FROM g WHERE shipped_at IS NOT NULL AND (placed_at IS NOT NULL OR delivered_at IS NOT NULL)
