, c AS (SELECT DISTINCT order_id, upper(status) AS status, updated_at FROM status_updates),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
           COALESCE(list_position(['PLACED','SHIPPED','DELIVERED','CANCELLED','RETURNED'], status), 0) DESC) AS rn
  FROM c
),
e AS (SELECT DISTINCT * FROM shop_orders)
SELECT e.order_id, e.customer_id, e.order_date, COALESCE(r.status, e.status) AS status, e.region_code,
       CASE WHEN r.status IS NOT NULL THEN 'feed' ELSE 'export' END AS status_source
FROM e LEFT JOIN r ON r.order_id = e.order_id AND r.rn = 1
