-- The 2025-01-01 subscriber extract stamped as open versions from that date.
SELECT *, DATE '2025-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'
