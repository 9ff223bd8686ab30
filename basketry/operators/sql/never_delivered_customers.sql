SELECT customer_id FROM o WHERE customer_id <> 'UNKNOWN'
EXCEPT
SELECT customer_id FROM o WHERE status = 'DELIVERED'
