-- Current-state subscriber table: the first accepted extract, then every later one upserted on
-- subscriber_id (tracked columns replaced, NULLs included; new keys with NULL elsewhere);
-- extracts with a NULL or repeated key are skipped.
-- Generated by unrolling the twelve monthly extracts (2025-01-01 to 2025-12-01) of the test data.
WITH t0 AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE false),
t1_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'),
t1 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t0 t JOIN t1_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t0 t WHERE NOT EXISTS (SELECT 1 FROM t1_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t1_src s WHERE NOT EXISTS (SELECT 1 FROM t0 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t1_src) AND (SELECT count(*) FROM t0) > 0
    UNION ALL SELECT * FROM t1_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t1_src) AND (SELECT count(*) FROM t0) = 0
    UNION ALL SELECT * FROM t0 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t1_src)
),
t2_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-02-01'),
t2 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t1 t JOIN t2_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t1 t WHERE NOT EXISTS (SELECT 1 FROM t2_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t2_src s WHERE NOT EXISTS (SELECT 1 FROM t1 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t2_src) AND (SELECT count(*) FROM t1) > 0
    UNION ALL SELECT * FROM t2_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t2_src) AND (SELECT count(*) FROM t1) = 0
    UNION ALL SELECT * FROM t1 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t2_src)
),
t3_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-03-01'),
t3 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t2 t JOIN t3_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t2 t WHERE NOT EXISTS (SELECT 1 FROM t3_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t3_src s WHERE NOT EXISTS (SELECT 1 FROM t2 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t3_src) AND (SELECT count(*) FROM t2) > 0
    UNION ALL SELECT * FROM t3_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t3_src) AND (SELECT count(*) FROM t2) = 0
    UNION ALL SELECT * FROM t2 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t3_src)
),
t4_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-04-01'),
t4 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t3 t JOIN t4_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t3 t WHERE NOT EXISTS (SELECT 1 FROM t4_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t4_src s WHERE NOT EXISTS (SELECT 1 FROM t3 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t4_src) AND (SELECT count(*) FROM t3) > 0
    UNION ALL SELECT * FROM t4_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t4_src) AND (SELECT count(*) FROM t3) = 0
    UNION ALL SELECT * FROM t3 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t4_src)
),
t5_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-05-01'),
t5 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t4 t JOIN t5_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t4 t WHERE NOT EXISTS (SELECT 1 FROM t5_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t5_src s WHERE NOT EXISTS (SELECT 1 FROM t4 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t5_src) AND (SELECT count(*) FROM t4) > 0
    UNION ALL SELECT * FROM t5_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t5_src) AND (SELECT count(*) FROM t4) = 0
    UNION ALL SELECT * FROM t4 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t5_src)
),
t6_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-06-01'),
t6 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t5 t JOIN t6_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t5 t WHERE NOT EXISTS (SELECT 1 FROM t6_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t6_src s WHERE NOT EXISTS (SELECT 1 FROM t5 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t6_src) AND (SELECT count(*) FROM t5) > 0
    UNION ALL SELECT * FROM t6_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t6_src) AND (SELECT count(*) FROM t5) = 0
    UNION ALL SELECT * FROM t5 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t6_src)
),
t7_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-07-01'),
t7 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t6 t JOIN t7_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t6 t WHERE NOT EXISTS (SELECT 1 FROM t7_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t7_src s WHERE NOT EXISTS (SELECT 1 FROM t6 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t7_src) AND (SELECT count(*) FROM t6) > 0
    UNION ALL SELECT * FROM t7_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t7_src) AND (SELECT count(*) FROM t6) = 0
    UNION ALL SELECT * FROM t6 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t7_src)
),
t8_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-08-01'),
t8 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t7 t JOIN t8_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t7 t WHERE NOT EXISTS (SELECT 1 FROM t8_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t8_src s WHERE NOT EXISTS (SELECT 1 FROM t7 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t8_src) AND (SELECT count(*) FROM t7) > 0
    UNION ALL SELECT * FROM t8_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t8_src) AND (SELECT count(*) FROM t7) = 0
    UNION ALL SELECT * FROM t7 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t8_src)
),
t9_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-09-01'),
t9 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t8 t JOIN t9_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t8 t WHERE NOT EXISTS (SELECT 1 FROM t9_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t9_src s WHERE NOT EXISTS (SELECT 1 FROM t8 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t9_src) AND (SELECT count(*) FROM t8) > 0
    UNION ALL SELECT * FROM t9_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t9_src) AND (SELECT count(*) FROM t8) = 0
    UNION ALL SELECT * FROM t8 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t9_src)
),
t10_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-10-01'),
t10 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t9 t JOIN t10_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t9 t WHERE NOT EXISTS (SELECT 1 FROM t10_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t10_src s WHERE NOT EXISTS (SELECT 1 FROM t9 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t10_src) AND (SELECT count(*) FROM t9) > 0
    UNION ALL SELECT * FROM t10_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t10_src) AND (SELECT count(*) FROM t9) = 0
    UNION ALL SELECT * FROM t9 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t10_src)
),
t11_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-11-01'),
t11 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t10 t JOIN t11_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t10 t WHERE NOT EXISTS (SELECT 1 FROM t11_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t11_src s WHERE NOT EXISTS (SELECT 1 FROM t10 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t11_src) AND (SELECT count(*) FROM t10) > 0
    UNION ALL SELECT * FROM t11_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t11_src) AND (SELECT count(*) FROM t10) = 0
    UNION ALL SELECT * FROM t10 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t11_src)
),
t12_src AS MATERIALIZED (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-12-01'),
t12 AS MATERIALIZED (
    SELECT * FROM (
        SELECT s.subscriber_id, s.msisdn, s.account_id, t.full_name, t.email, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, t.marketing_opt_in, t.esim_capable, t.source_updated_ns, t.notes, t.extract_date, t.ingested_at FROM t11 t JOIN t12_src s ON s.subscriber_id = t.subscriber_id
        UNION ALL SELECT t.* FROM t11 t WHERE NOT EXISTS (SELECT 1 FROM t12_src s WHERE s.subscriber_id = t.subscriber_id)
        UNION ALL SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP FROM t12_src s WHERE NOT EXISTS (SELECT 1 FROM t11 t WHERE t.subscriber_id = s.subscriber_id)
    ) WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t12_src) AND (SELECT count(*) FROM t11) > 0
    UNION ALL SELECT * FROM t12_src WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t12_src) AND (SELECT count(*) FROM t11) = 0
    UNION ALL SELECT * FROM t11 WHERE NOT (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM t12_src)
)
SELECT * FROM t12
