-- Type 1 plan table: the 2025-01-01 plan extract, then the 2025-02-01 extract upserted on plan_id
-- with its nine tracked columns (matched keys take them, NULLs included; new keys get NULL elsewhere).
WITH a AS (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-01-01'),
     b AS (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-02-01')
SELECT a.plan_id, b.plan_code, b.plan_name, b.plan_type, b.monthly_fee, b.data_allowance_mb, b.voice_minutes,
       b.roaming_zones, b.terms, b.active_flag, a.launch_date, a.note, a.source_updated_ns, a.extract_date, a.ingested_at
FROM a JOIN b ON a.plan_id = b.plan_id
UNION ALL
SELECT a.* FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.plan_id = a.plan_id)
UNION ALL
SELECT b.plan_id, b.plan_code, b.plan_name, b.plan_type, b.monthly_fee, b.data_allowance_mb, b.voice_minutes,
       b.roaming_zones, b.terms, b.active_flag, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.plan_id = b.plan_id)
