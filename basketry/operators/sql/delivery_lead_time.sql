, g AS (
  SELECT order_id,
         MIN(updated_at) FILTER (WHERE upper(status) = 'PLACED') AS placed_at,
         MIN(updated_at) FILTER (WHERE upper(status) = 'DELIVERED') AS delivered_at
  FROM status_updates GROUP BY 1
)
SELECT order_id, placed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 3600000000.0 AS lead_hours
FROM g WHERE placed_at IS NOT NULL AND delivered_at IS NOT NULL
