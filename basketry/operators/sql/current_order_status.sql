, c AS (SELECT DISTINCT order_id, upper(status) AS status, updated_at FROM status_updates),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
           COALESCE(list_position(['PLACED','SHIPPED','DELIVERED','CANCELLED','RETURNED'], status), 0) DESC) AS rn,
         COUNT(*) OVER (PARTITION BY order_id) AS changes
  FROM c
)
SELECT order_id, status, updated_at, CAST(changes AS BIGINT) AS changes FROM r WHERE rn = 1
