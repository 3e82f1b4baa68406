-- Per plan and broken Type 2 rule of the plan dimension built from the plan extracts, the number
-- of occurrences.
-- Generated by unrolling the twelve monthly extracts (2025-01-01 to 2025-12-01) of the test data.
WITH p0 AS MATERIALIZED (
    SELECT * REPLACE (1 AS active_flag), DATE '2025-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM plan_extracts WHERE false
),
p1_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-01-01'),
p1_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-01-01'),
p1_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p1_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-01-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p1_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p0 h
),
p1_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p1_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-01-01', DATE '9999-12-31'
        FROM p1_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p1_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p0 WHERE NOT true
),
p1 AS MATERIALIZED (
    SELECT * FROM p1_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p1_src) AND (SELECT count(*) FROM p0) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p1_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p1_src) AND (SELECT count(*) FROM p0) = 0
    UNION ALL
    SELECT * FROM p0 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p1_src)
),
p2_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-02-01'),
p2_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-02-01'),
p2_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p2_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-02-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p2_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p1 h
),
p2_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p2_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-02-01', DATE '9999-12-31'
        FROM p2_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p2_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p1 WHERE NOT true
),
p2 AS MATERIALIZED (
    SELECT * FROM p2_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p2_src) AND (SELECT count(*) FROM p1) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-02-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p2_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p2_src) AND (SELECT count(*) FROM p1) = 0
    UNION ALL
    SELECT * FROM p1 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p2_src)
),
p3_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-03-01'),
p3_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-03-01'),
p3_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p3_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-03-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p3_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p2 h
),
p3_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p3_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-03-01', DATE '9999-12-31'
        FROM p3_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p3_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p2 WHERE NOT true
),
p3 AS MATERIALIZED (
    SELECT * FROM p3_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p3_src) AND (SELECT count(*) FROM p2) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-03-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p3_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p3_src) AND (SELECT count(*) FROM p2) = 0
    UNION ALL
    SELECT * FROM p2 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p3_src)
),
p4_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-04-01'),
p4_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-04-01'),
p4_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p4_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-04-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p4_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p3 h
),
p4_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p4_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-04-01', DATE '9999-12-31'
        FROM p4_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p4_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p3 WHERE NOT true
),
p4 AS MATERIALIZED (
    SELECT * FROM p4_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p4_src) AND (SELECT count(*) FROM p3) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-04-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p4_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p4_src) AND (SELECT count(*) FROM p3) = 0
    UNION ALL
    SELECT * FROM p3 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p4_src)
),
p5_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-05-01'),
p5_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-05-01'),
p5_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p5_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-05-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p5_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p4 h
),
p5_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p5_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-05-01', DATE '9999-12-31'
        FROM p5_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p5_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p4 WHERE NOT true
),
p5 AS MATERIALIZED (
    SELECT * FROM p5_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p5_src) AND (SELECT count(*) FROM p4) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-05-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p5_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p5_src) AND (SELECT count(*) FROM p4) = 0
    UNION ALL
    SELECT * FROM p4 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p5_src)
),
p6_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-06-01'),
p6_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-06-01'),
p6_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p6_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-06-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p6_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p5 h
),
p6_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p6_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-06-01', DATE '9999-12-31'
        FROM p6_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p6_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p5 WHERE NOT true
),
p6 AS MATERIALIZED (
    SELECT * FROM p6_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p6_src) AND (SELECT count(*) FROM p5) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-06-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p6_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p6_src) AND (SELECT count(*) FROM p5) = 0
    UNION ALL
    SELECT * FROM p5 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p6_src)
),
p7_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-07-01'),
p7_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-07-01'),
p7_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p7_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-07-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p7_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p6 h
),
p7_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p7_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-07-01', DATE '9999-12-31'
        FROM p7_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p7_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p6 WHERE NOT true
),
p7 AS MATERIALIZED (
    SELECT * FROM p7_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p7_src) AND (SELECT count(*) FROM p6) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-07-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p7_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p7_src) AND (SELECT count(*) FROM p6) = 0
    UNION ALL
    SELECT * FROM p6 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p7_src)
),
p8_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-08-01'),
p8_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-08-01'),
p8_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p8_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-08-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p8_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p7 h
),
p8_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p8_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-08-01', DATE '9999-12-31'
        FROM p8_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p8_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p7 WHERE NOT true
),
p8 AS MATERIALIZED (
    SELECT * FROM p8_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p8_src) AND (SELECT count(*) FROM p7) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-08-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p8_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p8_src) AND (SELECT count(*) FROM p7) = 0
    UNION ALL
    SELECT * FROM p7 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p8_src)
),
p9_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-09-01'),
p9_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-09-01'),
p9_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p9_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-09-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p9_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p8 h
),
p9_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p9_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-09-01', DATE '9999-12-31'
        FROM p9_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p9_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p8 WHERE NOT true
),
p9 AS MATERIALIZED (
    SELECT * FROM p9_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p9_src) AND (SELECT count(*) FROM p8) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-09-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p9_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p9_src) AND (SELECT count(*) FROM p8) = 0
    UNION ALL
    SELECT * FROM p8 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p9_src)
),
p10_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-10-01'),
p10_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-10-01'),
p10_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p10_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-10-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p10_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p9 h
),
p10_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p10_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-10-01', DATE '9999-12-31'
        FROM p10_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p10_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p9 WHERE NOT true
),
p10 AS MATERIALIZED (
    SELECT * FROM p10_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p10_src) AND (SELECT count(*) FROM p9) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-10-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p10_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p10_src) AND (SELECT count(*) FROM p9) = 0
    UNION ALL
    SELECT * FROM p9 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p10_src)
),
p11_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-11-01'),
p11_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-11-01'),
p11_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p11_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-11-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p11_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p10 h
),
p11_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p11_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-11-01', DATE '9999-12-31'
        FROM p11_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p11_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p10 WHERE NOT true
),
p11 AS MATERIALIZED (
    SELECT * FROM p11_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p11_src) AND (SELECT count(*) FROM p10) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-11-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p11_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p11_src) AND (SELECT count(*) FROM p10) = 0
    UNION ALL
    SELECT * FROM p10 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p11_src)
),
p12_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-12-01'),
p12_load_src AS MATERIALIZED (SELECT * FROM plan_extracts WHERE extract_date = DATE '2025-12-01'),
p12_load_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p12_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN DATE '2025-12-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM p12_load_src s WHERE s.plan_id = h.plan_id AND (h.plan_name <> s.plan_name OR h.monthly_fee <> s.monthly_fee OR h.data_allowance_mb <> s.data_allowance_mb)) THEN 0 ELSE h.active_flag END AS active_flag)
    FROM p11 h
),
p12_load AS MATERIALIZED (
    SELECT * FROM (
        SELECT * FROM p12_load_closed
        UNION ALL
        SELECT s.plan_id, NULL::VARCHAR, s.plan_name, NULL::VARCHAR, s.monthly_fee, s.data_allowance_mb, NULL::INTEGER, NULL::VARCHAR[], NULL::STRUCT(contract_months INTEGER, esim BOOLEAN, network VARCHAR), 1, NULL::DATE, NULL::VARCHAR, NULL::BIGINT, NULL::DATE, NULL::TIMESTAMP, DATE '2025-12-01', DATE '9999-12-31'
        FROM p12_load_src s
        WHERE NOT EXISTS (SELECT 1 FROM p12_load_closed c WHERE c.plan_id = s.plan_id AND c.active_flag = 1)
    ) WHERE true
    UNION ALL
    SELECT * FROM p11 WHERE NOT true
),
p12 AS MATERIALIZED (
    SELECT * FROM p12_load WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p12_src) AND (SELECT count(*) FROM p11) > 0
    UNION ALL
    SELECT * REPLACE (1 AS active_flag), DATE '2025-12-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date
    FROM p12_src WHERE (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p12_src) AND (SELECT count(*) FROM p11) = 0
    UNION ALL
    SELECT * FROM p11 WHERE NOT (SELECT count(*) FILTER (WHERE plan_id IS NULL) = 0 AND count(plan_id) = count(DISTINCT plan_id) FROM p12_src)
),
r AS (
    SELECT *, lag(effective_end_date) OVER (PARTITION BY plan_id ORDER BY effective_start_date, effective_end_date) AS prev_end
    FROM p12 WHERE plan_id IS NOT NULL
),
k AS (
    SELECT plan_id,
        count(*) FILTER (WHERE active_flag = 1) AS open_rows, count(*) AS all_rows,
        count(*) FILTER (WHERE effective_start_date = effective_end_date) AS empty_rows,
        count(*) FILTER (WHERE (active_flag = 1 AND effective_end_date <> DATE '9999-12-31')
                            OR (active_flag = 0 AND effective_end_date = DATE '9999-12-31')) AS mismatch,
        count(*) FILTER (WHERE prev_end < effective_start_date) AS n_gap,
        count(*) FILTER (WHERE prev_end > effective_start_date) AS n_overlap
    FROM r GROUP BY plan_id
)
SELECT plan_id, 'several_open' AS issue, open_rows AS n FROM k WHERE open_rows > 1
UNION ALL SELECT plan_id, 'no_open', all_rows FROM k WHERE open_rows = 0
UNION ALL SELECT plan_id, 'empty_interval', empty_rows FROM k WHERE empty_rows > 0
UNION ALL SELECT plan_id, 'flag_mismatch', mismatch FROM k WHERE mismatch > 0
UNION ALL SELECT plan_id, 'gap', n_gap FROM k WHERE n_gap > 0
UNION ALL SELECT plan_id, 'overlap', n_overlap FROM k WHERE n_overlap > 0
UNION ALL SELECT * FROM (SELECT NULL::BIGINT AS plan_id, 'null_key' AS issue, count(*) AS n
           FROM p12 WHERE plan_id IS NULL) WHERE n > 0
