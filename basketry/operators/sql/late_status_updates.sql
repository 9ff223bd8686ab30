SELECT order_id, status, updated_at, received_at,
       (epoch_us(received_at) - epoch_us(updated_at)) / 60000000.0 AS delay_minutes
FROM status_updates
WHERE epoch_us(received_at) - epoch_us(updated_at) > 7200000000
