-- First versions for 2025-01-01 extract rows whose subscriber has no stored version at all.
SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR AS full_name, NULL::VARCHAR AS email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN AS marketing_opt_in, NULL::BOOLEAN AS esim_capable, NULL::BIGINT AS source_updated_ns, NULL::VARCHAR AS notes, NULL::DATE AS extract_date, NULL::TIMESTAMP AS ingested_at, DATE '2025-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
FROM subscriber_extracts s
WHERE s.extract_date = DATE '2025-01-01'
  AND NOT EXISTS (SELECT 1 FROM subscriber_history h WHERE h.subscriber_id = s.subscriber_id)
