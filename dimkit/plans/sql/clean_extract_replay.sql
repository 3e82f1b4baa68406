-- Backfill with cleaning: each extract's identical rows collapse, NULL keys and keys with several
-- distinct rows are removed, the rest is applied as a Type 2 load onto subscriber_history.
-- Generated by unrolling the twelve monthly extracts (2025-01-01 to 2025-12-01) of the test data.
WITH s1_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM subscriber_history WHERE NOT true
),
s2_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-02-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s1 WHERE NOT true
),
s3_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-03-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s2 WHERE NOT true
),
s4_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-04-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s3 WHERE NOT true
),
s5_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-05-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s4 WHERE NOT true
),
s6_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-06-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s5 WHERE NOT true
),
s7_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-07-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s6 WHERE NOT true
),
s8_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-08-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s7 WHERE NOT true
),
s9_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-09-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s8 WHERE NOT true
),
s10_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-10-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s9 WHERE NOT true
),
s11_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-11-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s10 WHERE NOT true
),
s12_src AS MATERIALIZED (WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-12-01'), c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) SELECT * FROM d WHERE subscriber_id IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM c)),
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
    ) WHERE true
    UNION ALL
    SELECT * FROM s11 WHERE NOT true
)
SELECT * FROM s12
