SELECT customer_id, email FROM accounts
WHERE email IS NULL OR NOT regexp_full_match(email, '[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+')
