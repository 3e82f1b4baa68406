-- After closing changed versions and adding new keys, new versions for 2025-01-01 extract rows
-- whose subscriber still has no open version.
WITH src AS (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'),
still_open AS (
    SELECT h.subscriber_id FROM subscriber_history h
    WHERE h.active_flag = 1 AND NOT EXISTS (
        SELECT 1 FROM src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services))
),
fresh AS (
    SELECT s.subscriber_id FROM src s
    WHERE NOT EXISTS (SELECT 1 FROM subscriber_history h WHERE h.subscriber_id = s.subscriber_id)
)
SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR AS full_name, NULL::VARCHAR AS email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN AS marketing_opt_in, NULL::BOOLEAN AS esim_capable, NULL::BIGINT AS source_updated_ns, NULL::VARCHAR AS notes, NULL::DATE AS extract_date, NULL::TIMESTAMP AS ingested_at, DATE '2025-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM still_open o WHERE o.subscriber_id = s.subscriber_id)
  AND NOT EXISTS (SELECT 1 FROM fresh f WHERE f.subscriber_id = s.subscriber_id)
