-- Versions closed and inserted by the streamed subscriber loads: rows of one extract_date landing less than 24 hours apart form one
-- load; loads apply in order of first landing onto subscriber_history. A load with a NULL or
-- repeated key, or dated before the latest open version start, leaves the state unchanged.
-- Unrolled to 24 load slots; slots beyond the number of loads change nothing.
WITH sessions AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR ingested_at - prev_ts >= INTERVAL 24 HOUR THEN 1 ELSE 0 END)
        OVER (PARTITION BY extract_date ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS session
    FROM (SELECT *, lag(ingested_at) OVER (PARTITION BY extract_date ORDER BY ingested_at) AS prev_ts FROM subscriber_extracts)
),
loads AS (
    SELECT extract_date, session, row_number() OVER (ORDER BY min(ingested_at), extract_date) AS k
    FROM sessions GROUP BY extract_date, session
),
landed AS MATERIALIZED (SELECT s.* EXCLUDE (prev_ts, session), l.k FROM sessions s JOIN loads l USING (extract_date, session)),
l1_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 1),
l1_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l1_src) AND (SELECT any_value(extract_date) FROM l1_src) >= coalesce((SELECT max(effective_start_date) FROM subscriber_history WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l1_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l1_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l1_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l1_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l1_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM subscriber_history h
),
l1_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l1_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l1_src s
    WHERE NOT EXISTS (SELECT 1 FROM l1_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l1_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l1_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l1_closed WHERE closed_now AND (SELECT ok FROM l1_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l1_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l1_new WHERE (SELECT ok FROM l1_ok)
),
l1 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l1_closed WHERE (SELECT ok FROM l1_ok)
    UNION ALL SELECT * FROM l1_new WHERE (SELECT ok FROM l1_ok)
    UNION ALL SELECT * FROM subscriber_history WHERE NOT (SELECT ok FROM l1_ok)
),
l2_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 2),
l2_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l2_src) AND (SELECT any_value(extract_date) FROM l2_src) >= coalesce((SELECT max(effective_start_date) FROM l1 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l2_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l2_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l2_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l2_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l2_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l1 h
),
l2_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l2_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l2_src s
    WHERE NOT EXISTS (SELECT 1 FROM l2_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l2_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l2_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l2_closed WHERE closed_now AND (SELECT ok FROM l2_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l2_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l2_new WHERE (SELECT ok FROM l2_ok)
),
l2 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l2_closed WHERE (SELECT ok FROM l2_ok)
    UNION ALL SELECT * FROM l2_new WHERE (SELECT ok FROM l2_ok)
    UNION ALL SELECT * FROM l1 WHERE NOT (SELECT ok FROM l2_ok)
),
l3_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 3),
l3_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l3_src) AND (SELECT any_value(extract_date) FROM l3_src) >= coalesce((SELECT max(effective_start_date) FROM l2 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l3_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l3_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l3_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l3_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l3_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l2 h
),
l3_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l3_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l3_src s
    WHERE NOT EXISTS (SELECT 1 FROM l3_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l3_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l3_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l3_closed WHERE closed_now AND (SELECT ok FROM l3_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l3_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l3_new WHERE (SELECT ok FROM l3_ok)
),
l3 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l3_closed WHERE (SELECT ok FROM l3_ok)
    UNION ALL SELECT * FROM l3_new WHERE (SELECT ok FROM l3_ok)
    UNION ALL SELECT * FROM l2 WHERE NOT (SELECT ok FROM l3_ok)
),
l4_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 4),
l4_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l4_src) AND (SELECT any_value(extract_date) FROM l4_src) >= coalesce((SELECT max(effective_start_date) FROM l3 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l4_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l4_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l4_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l4_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l4_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l3 h
),
l4_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l4_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l4_src s
    WHERE NOT EXISTS (SELECT 1 FROM l4_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l4_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l4_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l4_closed WHERE closed_now AND (SELECT ok FROM l4_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l4_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l4_new WHERE (SELECT ok FROM l4_ok)
),
l4 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l4_closed WHERE (SELECT ok FROM l4_ok)
    UNION ALL SELECT * FROM l4_new WHERE (SELECT ok FROM l4_ok)
    UNION ALL SELECT * FROM l3 WHERE NOT (SELECT ok FROM l4_ok)
),
l5_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 5),
l5_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l5_src) AND (SELECT any_value(extract_date) FROM l5_src) >= coalesce((SELECT max(effective_start_date) FROM l4 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l5_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l5_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l5_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l5_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l5_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l4 h
),
l5_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l5_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l5_src s
    WHERE NOT EXISTS (SELECT 1 FROM l5_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l5_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l5_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l5_closed WHERE closed_now AND (SELECT ok FROM l5_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l5_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l5_new WHERE (SELECT ok FROM l5_ok)
),
l5 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l5_closed WHERE (SELECT ok FROM l5_ok)
    UNION ALL SELECT * FROM l5_new WHERE (SELECT ok FROM l5_ok)
    UNION ALL SELECT * FROM l4 WHERE NOT (SELECT ok FROM l5_ok)
),
l6_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 6),
l6_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l6_src) AND (SELECT any_value(extract_date) FROM l6_src) >= coalesce((SELECT max(effective_start_date) FROM l5 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l6_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l6_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l6_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l6_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l6_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l5 h
),
l6_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l6_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l6_src s
    WHERE NOT EXISTS (SELECT 1 FROM l6_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l6_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l6_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l6_closed WHERE closed_now AND (SELECT ok FROM l6_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l6_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l6_new WHERE (SELECT ok FROM l6_ok)
),
l6 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l6_closed WHERE (SELECT ok FROM l6_ok)
    UNION ALL SELECT * FROM l6_new WHERE (SELECT ok FROM l6_ok)
    UNION ALL SELECT * FROM l5 WHERE NOT (SELECT ok FROM l6_ok)
),
l7_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 7),
l7_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l7_src) AND (SELECT any_value(extract_date) FROM l7_src) >= coalesce((SELECT max(effective_start_date) FROM l6 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l7_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l7_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l7_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l7_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l7_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l6 h
),
l7_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l7_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l7_src s
    WHERE NOT EXISTS (SELECT 1 FROM l7_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l7_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l7_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l7_closed WHERE closed_now AND (SELECT ok FROM l7_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l7_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l7_new WHERE (SELECT ok FROM l7_ok)
),
l7 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l7_closed WHERE (SELECT ok FROM l7_ok)
    UNION ALL SELECT * FROM l7_new WHERE (SELECT ok FROM l7_ok)
    UNION ALL SELECT * FROM l6 WHERE NOT (SELECT ok FROM l7_ok)
),
l8_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 8),
l8_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l8_src) AND (SELECT any_value(extract_date) FROM l8_src) >= coalesce((SELECT max(effective_start_date) FROM l7 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l8_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l8_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l8_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l8_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l8_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l7 h
),
l8_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l8_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l8_src s
    WHERE NOT EXISTS (SELECT 1 FROM l8_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l8_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l8_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l8_closed WHERE closed_now AND (SELECT ok FROM l8_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l8_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l8_new WHERE (SELECT ok FROM l8_ok)
),
l8 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l8_closed WHERE (SELECT ok FROM l8_ok)
    UNION ALL SELECT * FROM l8_new WHERE (SELECT ok FROM l8_ok)
    UNION ALL SELECT * FROM l7 WHERE NOT (SELECT ok FROM l8_ok)
),
l9_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 9),
l9_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l9_src) AND (SELECT any_value(extract_date) FROM l9_src) >= coalesce((SELECT max(effective_start_date) FROM l8 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l9_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l9_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l9_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l9_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l9_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l8 h
),
l9_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l9_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l9_src s
    WHERE NOT EXISTS (SELECT 1 FROM l9_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l9_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l9_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l9_closed WHERE closed_now AND (SELECT ok FROM l9_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l9_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l9_new WHERE (SELECT ok FROM l9_ok)
),
l9 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l9_closed WHERE (SELECT ok FROM l9_ok)
    UNION ALL SELECT * FROM l9_new WHERE (SELECT ok FROM l9_ok)
    UNION ALL SELECT * FROM l8 WHERE NOT (SELECT ok FROM l9_ok)
),
l10_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 10),
l10_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l10_src) AND (SELECT any_value(extract_date) FROM l10_src) >= coalesce((SELECT max(effective_start_date) FROM l9 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l10_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l10_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l10_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l10_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l10_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l9 h
),
l10_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l10_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l10_src s
    WHERE NOT EXISTS (SELECT 1 FROM l10_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l10_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l10_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l10_closed WHERE closed_now AND (SELECT ok FROM l10_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l10_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l10_new WHERE (SELECT ok FROM l10_ok)
),
l10 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l10_closed WHERE (SELECT ok FROM l10_ok)
    UNION ALL SELECT * FROM l10_new WHERE (SELECT ok FROM l10_ok)
    UNION ALL SELECT * FROM l9 WHERE NOT (SELECT ok FROM l10_ok)
),
l11_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 11),
l11_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l11_src) AND (SELECT any_value(extract_date) FROM l11_src) >= coalesce((SELECT max(effective_start_date) FROM l10 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l11_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l11_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l11_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l11_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l11_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l10 h
),
l11_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l11_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l11_src s
    WHERE NOT EXISTS (SELECT 1 FROM l11_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l11_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l11_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l11_closed WHERE closed_now AND (SELECT ok FROM l11_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l11_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l11_new WHERE (SELECT ok FROM l11_ok)
),
l11 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l11_closed WHERE (SELECT ok FROM l11_ok)
    UNION ALL SELECT * FROM l11_new WHERE (SELECT ok FROM l11_ok)
    UNION ALL SELECT * FROM l10 WHERE NOT (SELECT ok FROM l11_ok)
),
l12_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 12),
l12_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l12_src) AND (SELECT any_value(extract_date) FROM l12_src) >= coalesce((SELECT max(effective_start_date) FROM l11 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l12_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l12_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l12_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l12_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l12_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l11 h
),
l12_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l12_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l12_src s
    WHERE NOT EXISTS (SELECT 1 FROM l12_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l12_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l12_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l12_closed WHERE closed_now AND (SELECT ok FROM l12_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l12_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l12_new WHERE (SELECT ok FROM l12_ok)
),
l12 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l12_closed WHERE (SELECT ok FROM l12_ok)
    UNION ALL SELECT * FROM l12_new WHERE (SELECT ok FROM l12_ok)
    UNION ALL SELECT * FROM l11 WHERE NOT (SELECT ok FROM l12_ok)
),
l13_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 13),
l13_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l13_src) AND (SELECT any_value(extract_date) FROM l13_src) >= coalesce((SELECT max(effective_start_date) FROM l12 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l13_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l13_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l13_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l13_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l13_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l12 h
),
l13_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l13_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l13_src s
    WHERE NOT EXISTS (SELECT 1 FROM l13_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l13_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l13_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l13_closed WHERE closed_now AND (SELECT ok FROM l13_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l13_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l13_new WHERE (SELECT ok FROM l13_ok)
),
l13 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l13_closed WHERE (SELECT ok FROM l13_ok)
    UNION ALL SELECT * FROM l13_new WHERE (SELECT ok FROM l13_ok)
    UNION ALL SELECT * FROM l12 WHERE NOT (SELECT ok FROM l13_ok)
),
l14_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 14),
l14_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l14_src) AND (SELECT any_value(extract_date) FROM l14_src) >= coalesce((SELECT max(effective_start_date) FROM l13 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l14_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l14_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l14_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l14_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l14_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l13 h
),
l14_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l14_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l14_src s
    WHERE NOT EXISTS (SELECT 1 FROM l14_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l14_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l14_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l14_closed WHERE closed_now AND (SELECT ok FROM l14_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l14_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l14_new WHERE (SELECT ok FROM l14_ok)
),
l14 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l14_closed WHERE (SELECT ok FROM l14_ok)
    UNION ALL SELECT * FROM l14_new WHERE (SELECT ok FROM l14_ok)
    UNION ALL SELECT * FROM l13 WHERE NOT (SELECT ok FROM l14_ok)
),
l15_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 15),
l15_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l15_src) AND (SELECT any_value(extract_date) FROM l15_src) >= coalesce((SELECT max(effective_start_date) FROM l14 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l15_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l15_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l15_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l15_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l15_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l14 h
),
l15_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l15_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l15_src s
    WHERE NOT EXISTS (SELECT 1 FROM l15_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l15_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l15_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l15_closed WHERE closed_now AND (SELECT ok FROM l15_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l15_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l15_new WHERE (SELECT ok FROM l15_ok)
),
l15 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l15_closed WHERE (SELECT ok FROM l15_ok)
    UNION ALL SELECT * FROM l15_new WHERE (SELECT ok FROM l15_ok)
    UNION ALL SELECT * FROM l14 WHERE NOT (SELECT ok FROM l15_ok)
),
l16_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 16),
l16_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l16_src) AND (SELECT any_value(extract_date) FROM l16_src) >= coalesce((SELECT max(effective_start_date) FROM l15 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l16_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l16_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l16_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l16_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l16_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l15 h
),
l16_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l16_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l16_src s
    WHERE NOT EXISTS (SELECT 1 FROM l16_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l16_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l16_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l16_closed WHERE closed_now AND (SELECT ok FROM l16_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l16_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l16_new WHERE (SELECT ok FROM l16_ok)
),
l16 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l16_closed WHERE (SELECT ok FROM l16_ok)
    UNION ALL SELECT * FROM l16_new WHERE (SELECT ok FROM l16_ok)
    UNION ALL SELECT * FROM l15 WHERE NOT (SELECT ok FROM l16_ok)
),
l17_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 17),
l17_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l17_src) AND (SELECT any_value(extract_date) FROM l17_src) >= coalesce((SELECT max(effective_start_date) FROM l16 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l17_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l17_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l17_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l17_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l17_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l16 h
),
l17_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l17_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l17_src s
    WHERE NOT EXISTS (SELECT 1 FROM l17_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l17_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l17_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l17_closed WHERE closed_now AND (SELECT ok FROM l17_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l17_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l17_new WHERE (SELECT ok FROM l17_ok)
),
l17 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l17_closed WHERE (SELECT ok FROM l17_ok)
    UNION ALL SELECT * FROM l17_new WHERE (SELECT ok FROM l17_ok)
    UNION ALL SELECT * FROM l16 WHERE NOT (SELECT ok FROM l17_ok)
),
l18_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 18),
l18_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l18_src) AND (SELECT any_value(extract_date) FROM l18_src) >= coalesce((SELECT max(effective_start_date) FROM l17 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l18_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l18_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l18_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l18_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l18_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l17 h
),
l18_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l18_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l18_src s
    WHERE NOT EXISTS (SELECT 1 FROM l18_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l18_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l18_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l18_closed WHERE closed_now AND (SELECT ok FROM l18_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l18_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l18_new WHERE (SELECT ok FROM l18_ok)
),
l18 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l18_closed WHERE (SELECT ok FROM l18_ok)
    UNION ALL SELECT * FROM l18_new WHERE (SELECT ok FROM l18_ok)
    UNION ALL SELECT * FROM l17 WHERE NOT (SELECT ok FROM l18_ok)
),
l19_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 19),
l19_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l19_src) AND (SELECT any_value(extract_date) FROM l19_src) >= coalesce((SELECT max(effective_start_date) FROM l18 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l19_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l19_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l19_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l19_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l19_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l18 h
),
l19_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l19_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l19_src s
    WHERE NOT EXISTS (SELECT 1 FROM l19_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l19_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l19_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l19_closed WHERE closed_now AND (SELECT ok FROM l19_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l19_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l19_new WHERE (SELECT ok FROM l19_ok)
),
l19 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l19_closed WHERE (SELECT ok FROM l19_ok)
    UNION ALL SELECT * FROM l19_new WHERE (SELECT ok FROM l19_ok)
    UNION ALL SELECT * FROM l18 WHERE NOT (SELECT ok FROM l19_ok)
),
l20_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 20),
l20_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l20_src) AND (SELECT any_value(extract_date) FROM l20_src) >= coalesce((SELECT max(effective_start_date) FROM l19 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l20_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l20_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l20_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l20_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l20_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l19 h
),
l20_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l20_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l20_src s
    WHERE NOT EXISTS (SELECT 1 FROM l20_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l20_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l20_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l20_closed WHERE closed_now AND (SELECT ok FROM l20_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l20_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l20_new WHERE (SELECT ok FROM l20_ok)
),
l20 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l20_closed WHERE (SELECT ok FROM l20_ok)
    UNION ALL SELECT * FROM l20_new WHERE (SELECT ok FROM l20_ok)
    UNION ALL SELECT * FROM l19 WHERE NOT (SELECT ok FROM l20_ok)
),
l21_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 21),
l21_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l21_src) AND (SELECT any_value(extract_date) FROM l21_src) >= coalesce((SELECT max(effective_start_date) FROM l20 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l21_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l21_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l21_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l21_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l21_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l20 h
),
l21_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l21_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l21_src s
    WHERE NOT EXISTS (SELECT 1 FROM l21_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l21_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l21_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l21_closed WHERE closed_now AND (SELECT ok FROM l21_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l21_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l21_new WHERE (SELECT ok FROM l21_ok)
),
l21 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l21_closed WHERE (SELECT ok FROM l21_ok)
    UNION ALL SELECT * FROM l21_new WHERE (SELECT ok FROM l21_ok)
    UNION ALL SELECT * FROM l20 WHERE NOT (SELECT ok FROM l21_ok)
),
l22_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 22),
l22_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l22_src) AND (SELECT any_value(extract_date) FROM l22_src) >= coalesce((SELECT max(effective_start_date) FROM l21 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l22_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l22_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l22_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l22_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l22_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l21 h
),
l22_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l22_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l22_src s
    WHERE NOT EXISTS (SELECT 1 FROM l22_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l22_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l22_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l22_closed WHERE closed_now AND (SELECT ok FROM l22_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l22_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l22_new WHERE (SELECT ok FROM l22_ok)
),
l22 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l22_closed WHERE (SELECT ok FROM l22_ok)
    UNION ALL SELECT * FROM l22_new WHERE (SELECT ok FROM l22_ok)
    UNION ALL SELECT * FROM l21 WHERE NOT (SELECT ok FROM l22_ok)
),
l23_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 23),
l23_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l23_src) AND (SELECT any_value(extract_date) FROM l23_src) >= coalesce((SELECT max(effective_start_date) FROM l22 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l23_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l23_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l23_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l23_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l23_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l22 h
),
l23_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l23_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l23_src s
    WHERE NOT EXISTS (SELECT 1 FROM l23_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l23_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l23_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l23_closed WHERE closed_now AND (SELECT ok FROM l23_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l23_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l23_new WHERE (SELECT ok FROM l23_ok)
),
l23 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l23_closed WHERE (SELECT ok FROM l23_ok)
    UNION ALL SELECT * FROM l23_new WHERE (SELECT ok FROM l23_ok)
    UNION ALL SELECT * FROM l22 WHERE NOT (SELECT ok FROM l23_ok)
),
l24_src AS MATERIALIZED (SELECT * EXCLUDE (k) FROM landed WHERE k = 24),
l24_ok AS MATERIALIZED (SELECT (SELECT count(*) > 0 AND count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM l24_src) AND (SELECT any_value(extract_date) FROM l24_src) >= coalesce((SELECT max(effective_start_date) FROM l23 WHERE active_flag = 1), DATE '0001-01-01') AS ok),
l24_closed AS MATERIALIZED (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l24_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN (SELECT any_value(extract_date) FROM l24_src) ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (SELECT 1 FROM l24_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) THEN 0 ELSE h.active_flag END AS active_flag),
        h.active_flag = 1 AND EXISTS (SELECT 1 FROM l24_src s WHERE s.subscriber_id = h.subscriber_id AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services)) AS closed_now
    FROM l23 h
),
l24_new AS MATERIALIZED (
    SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status, s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP, (SELECT any_value(extract_date) FROM l24_src) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS active_flag
    FROM l24_src s
    WHERE NOT EXISTS (SELECT 1 FROM l24_closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
),
l24_feed AS MATERIALIZED (
    SELECT (SELECT any_value(extract_date) FROM l24_src) AS load_date, 'close' AS change_type, subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l24_closed WHERE closed_now AND (SELECT ok FROM l24_ok)
    UNION ALL
    SELECT (SELECT any_value(extract_date) FROM l24_src), 'insert', subscriber_id, plan_id, effective_start_date, effective_end_date
    FROM l24_new WHERE (SELECT ok FROM l24_ok)
),
l24 AS MATERIALIZED (
    SELECT * EXCLUDE (closed_now) FROM l24_closed WHERE (SELECT ok FROM l24_ok)
    UNION ALL SELECT * FROM l24_new WHERE (SELECT ok FROM l24_ok)
    UNION ALL SELECT * FROM l23 WHERE NOT (SELECT ok FROM l24_ok)
)
SELECT * FROM l1_feed UNION ALL SELECT * FROM l2_feed UNION ALL SELECT * FROM l3_feed UNION ALL SELECT * FROM l4_feed UNION ALL SELECT * FROM l5_feed UNION ALL SELECT * FROM l6_feed UNION ALL SELECT * FROM l7_feed UNION ALL SELECT * FROM l8_feed UNION ALL SELECT * FROM l9_feed UNION ALL SELECT * FROM l10_feed UNION ALL SELECT * FROM l11_feed UNION ALL SELECT * FROM l12_feed UNION ALL SELECT * FROM l13_feed UNION ALL SELECT * FROM l14_feed UNION ALL SELECT * FROM l15_feed UNION ALL SELECT * FROM l16_feed UNION ALL SELECT * FROM l17_feed UNION ALL SELECT * FROM l18_feed UNION ALL SELECT * FROM l19_feed UNION ALL SELECT * FROM l20_feed UNION ALL SELECT * FROM l21_feed UNION ALL SELECT * FROM l22_feed UNION ALL SELECT * FROM l23_feed UNION ALL SELECT * FROM l24_feed
