, c AS (SELECT DISTINCT order_id, upper(status) AS status, updated_at FROM status_updates),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
           COALESCE(list_position(['PLACED','SHIPPED','DELIVERED','CANCELLED','RETURNED'], status), 0) DESC) AS rn
  FROM c
),
e AS (SELECT DISTINCT order_id, status AS export_status FROM shop_orders)
SELECT e.order_id, e.export_status, r.status AS feed_status
FROM e JOIN r ON r.order_id = e.order_id AND r.rn = 1
WHERE e.export_status IS NULL OR upper(e.export_status) <> r.status
