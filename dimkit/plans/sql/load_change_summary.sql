-- Per extract date of the subscriber backfill, against the state before its load: keys added,
-- reopened, changed, unchanged and missed, or 'rejected' with NULL counts.
-- Generated by unrolling the twelve monthly extracts (2025-01-01 to 2025-12-01) of the test data.
WITH s1_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'),
s1_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s1_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-01-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s1_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM subscriber_history h
),
s1 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s1_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-01-01', DATE '9999-12-31', 1
        FROM s1_src s
        WHERE NOT EXISTS (SELECT 1 FROM s1_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s1_src)
    UNION ALL
    SELECT * FROM subscriber_history WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s1_src)
),
s2_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-02-01'),
s2_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s2_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-02-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s2_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s1 h
),
s2 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s2_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-02-01', DATE '9999-12-31', 1
        FROM s2_src s
        WHERE NOT EXISTS (SELECT 1 FROM s2_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s2_src)
    UNION ALL
    SELECT * FROM s1 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s2_src)
),
s3_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-03-01'),
s3_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s3_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-03-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s3_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s2 h
),
s3 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s3_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-03-01', DATE '9999-12-31', 1
        FROM s3_src s
        WHERE NOT EXISTS (SELECT 1 FROM s3_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s3_src)
    UNION ALL
    SELECT * FROM s2 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s3_src)
),
s4_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-04-01'),
s4_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s4_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-04-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s4_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s3 h
),
s4 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s4_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-04-01', DATE '9999-12-31', 1
        FROM s4_src s
        WHERE NOT EXISTS (SELECT 1 FROM s4_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s4_src)
    UNION ALL
    SELECT * FROM s3 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s4_src)
),
s5_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-05-01'),
s5_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s5_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-05-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s5_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s4 h
),
s5 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s5_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-05-01', DATE '9999-12-31', 1
        FROM s5_src s
        WHERE NOT EXISTS (SELECT 1 FROM s5_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s5_src)
    UNION ALL
    SELECT * FROM s4 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s5_src)
),
s6_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-06-01'),
s6_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s6_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-06-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s6_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s5 h
),
s6 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s6_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-06-01', DATE '9999-12-31', 1
        FROM s6_src s
        WHERE NOT EXISTS (SELECT 1 FROM s6_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s6_src)
    UNION ALL
    SELECT * FROM s5 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s6_src)
),
s7_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-07-01'),
s7_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s7_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-07-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s7_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s6 h
),
s7 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s7_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-07-01', DATE '9999-12-31', 1
        FROM s7_src s
        WHERE NOT EXISTS (SELECT 1 FROM s7_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s7_src)
    UNION ALL
    SELECT * FROM s6 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s7_src)
),
s8_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-08-01'),
s8_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s8_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-08-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s8_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s7 h
),
s8 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s8_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-08-01', DATE '9999-12-31', 1
        FROM s8_src s
        WHERE NOT EXISTS (SELECT 1 FROM s8_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s8_src)
    UNION ALL
    SELECT * FROM s7 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s8_src)
),
s9_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-09-01'),
s9_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s9_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-09-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s9_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s8 h
),
s9 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s9_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-09-01', DATE '9999-12-31', 1
        FROM s9_src s
        WHERE NOT EXISTS (SELECT 1 FROM s9_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s9_src)
    UNION ALL
    SELECT * FROM s8 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s9_src)
),
s10_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-10-01'),
s10_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s10_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-10-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s10_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s9 h
),
s10 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s10_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-10-01', DATE '9999-12-31', 1
        FROM s10_src s
        WHERE NOT EXISTS (SELECT 1 FROM s10_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s10_src)
    UNION ALL
    SELECT * FROM s9 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s10_src)
),
s11_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-11-01'),
s11_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s11_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-11-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s11_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s10 h
),
s11 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s11_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-11-01', DATE '9999-12-31', 1
        FROM s11_src s
        WHERE NOT EXISTS (SELECT 1 FROM s11_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s11_src)
    UNION ALL
    SELECT * FROM s10 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s11_src)
),
s12_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-12-01'),
s12_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s12_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN DATE '2025-12-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM s12_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM s11 h
),
s12 AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM s12_closed
        UNION ALL
        SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, DATE '2025-12-01', DATE '9999-12-31', 1
        FROM s12_src s
        WHERE NOT EXISTS (SELECT 1 FROM s12_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s12_src)
    UNION ALL
    SELECT * FROM s11 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM s12_src)
)
SELECT DATE '2025-01-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s1_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM subscriber_history h JOIN s1_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s1_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM subscriber_history WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s1_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-02-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s2_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s1 h JOIN s2_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s2_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s1 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s2_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-03-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s3_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s2 h JOIN s3_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s3_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s2 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s3_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-04-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s4_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s3 h JOIN s4_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s4_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s3 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s4_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-05-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s5_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s4 h JOIN s5_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s5_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s4 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s5_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-06-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s6_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s5 h JOIN s6_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s6_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s5 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s6_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-07-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s7_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s6 h JOIN s7_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s7_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s6 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s7_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-08-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s8_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s7 h JOIN s8_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s8_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s7 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s8_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-09-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s9_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s8 h JOIN s9_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s9_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s8 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s9_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-10-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s10_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s9 h JOIN s10_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s10_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s9 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s10_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-11-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s11_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s10 h JOIN s11_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s11_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s10 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s11_src), NULL
) GROUP BY ok
UNION ALL
SELECT DATE '2025-12-01' AS extract_date,
    CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'new') END AS new_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'reopened') END AS reopened_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'changed') END AS changed_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'unchanged') END AS unchanged_keys,
    CASE WHEN ok THEN count(*) FILTER (WHERE action = 'missing') END AS missing_keys
FROM (
    SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s12_src) AS ok,
        CASE WHEN sk.subscriber_id IS NULL THEN 'missing' WHEN tk.subscriber_id IS NULL THEN 'new'
             WHEN tk.has_open = 0 THEN 'reopened'
             WHEN EXISTS (SELECT 1 FROM s11 h JOIN s12_src s ON s.subscriber_id = h.subscriber_id
                          WHERE h.subscriber_id = sk.subscriber_id AND h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 'changed'
             ELSE 'unchanged' END AS action
    FROM (SELECT DISTINCT subscriber_id FROM s12_src WHERE subscriber_id IS NOT NULL) sk
    FULL JOIN (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
               FROM s11 WHERE subscriber_id IS NOT NULL GROUP BY 1) tk ON sk.subscriber_id = tk.subscriber_id
    WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
    UNION ALL SELECT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id)
            FROM s12_src), NULL
) GROUP BY ok
