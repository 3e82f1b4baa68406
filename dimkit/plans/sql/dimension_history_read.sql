-- The subscriber dimension after the 2025-01-01 and then the 2025-02-01 Type 2 loads onto
-- subscriber_history, each version once; a load whose extract has a NULL or repeated key is
-- rejected and leaves the state as it was.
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
)
SELECT * FROM s2
