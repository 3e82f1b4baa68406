-- Versions the 2025-01-01 subscriber load closes (as stored after closing) and opens; none when the
-- extract has a NULL or repeated key (the load is rejected).
WITH src AS (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'),
hit AS (
    SELECT h.*, h.active_flag = 1 AND EXISTS (
        SELECT 1 FROM src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS chg
    FROM subscriber_history h
)
SELECT 'close' AS change_type, * EXCLUDE (chg) REPLACE (DATE '2025-01-01' AS effective_end_date, 0 AS active_flag)
FROM hit WHERE chg AND (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM src)
UNION ALL
SELECT 'insert' AS change_type, s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR AS full_name, NULL::VARCHAR AS email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN AS marketing_opt_in, NULL::BOOLEAN AS esim_capable, NULL::BIGINT AS source_updated_ns, NULL::VARCHAR AS notes, NULL::DATE AS extract_date, NULL::TIMESTAMP AS ingested_at, DATE '2025-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM hit c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1 AND NOT c.chg)
  AND (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM src)
