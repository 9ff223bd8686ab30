, deliveries AS (
  SELECT DISTINCT order_id, updated_at AS delivered_at
  FROM status_updates WHERE upper(status) = 'DELIVERED' AND received_at <= updated_at + INTERVAL 5 DAY
),
requests AS (SELECT DISTINCT ON (request_id) * FROM return_requests),
items AS (SELECT DISTINCT ON (item_id) item_id, order_id FROM order_lines)
SELECT request_id, item_id, order_id, delivered_at, requested_at, reason
FROM requests JOIN items USING (item_id) JOIN deliveries USING (order_id)
WHERE requested_at BETWEEN delivered_at AND delivered_at + INTERVAL 7 DAY
