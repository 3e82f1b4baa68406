-- First 100 rows of the 2025-01-01 subscriber extract by key, NULL keys first.
SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'
ORDER BY subscriber_id NULLS FIRST LIMIT 100
