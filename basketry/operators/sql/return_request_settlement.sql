, requests AS (SELECT DISTINCT ON (request_id) request_id, item_id, requested_at FROM return_requests),
bought AS (
  SELECT DISTINCT ON (item_id) item_id, order_id, round(rev, 2) AS value FROM l WHERE quantity > 0
),
changes AS (
  SELECT DISTINCT order_id, upper(status) AS status, updated_at,
         COALESCE(list_position(['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'], upper(status)), 0) AS place
  FROM status_updates
),
asked AS (
  SELECT r.*, b.order_id, b.value, b.item_id IS NOT NULL AS found,
         (SELECT c.status FROM changes c WHERE c.order_id = b.order_id AND c.updated_at <= r.requested_at
          ORDER BY c.updated_at DESC, place DESC, status DESC LIMIT 1) AS status_at_request
  FROM requests r LEFT JOIN bought b USING (item_id)
),
judged AS (
  SELECT *, row_number() OVER (
           PARTITION BY item_id, found AND status_at_request IS NOT DISTINCT FROM 'DELIVERED'
           ORDER BY requested_at, request_id) AS turn
  FROM asked
),
decided AS (
  SELECT *, CASE WHEN NOT found THEN 'unknown_line'
                 WHEN status_at_request IS DISTINCT FROM 'DELIVERED' THEN 'not_delivered'
                 WHEN turn = 1 THEN 'accepted' ELSE 'repeated' END AS decision
  FROM judged
)
SELECT request_id, item_id, order_id, requested_at, status_at_request, decision,
       CASE WHEN decision = 'accepted' THEN value ELSE 0 END AS refund
FROM decided
