-- The stored history with open versions that differ from the 2025-01-01 extract closed that day.
WITH src AS (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'),
hit AS (
    SELECT h.*, h.active_flag = 1 AND EXISTS (
        SELECT 1 FROM src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS chg
    FROM subscriber_history h
)
SELECT * EXCLUDE (chg) REPLACE (
    CASE WHEN chg THEN DATE '2025-01-01' ELSE effective_end_date END AS effective_end_date,
    CASE WHEN chg THEN 0 ELSE active_flag END AS active_flag)
FROM hit
