, c AS (
  SELECT date_trunc('hour', updated_at) AS window_start, upper(status) AS status, order_id, updated_at,
         MAX(CASE WHEN received_at <= date_trunc('hour', updated_at) + INTERVAL 3 HOUR THEN 1 ELSE 0 END) AS ok
  FROM status_updates GROUP BY 1, 2, 3, 4
)
SELECT window_start, status, CAST(SUM(ok) AS BIGINT) AS changes, CAST(SUM(1 - ok) AS BIGINT) AS dropped_late
FROM c GROUP BY 1, 2
