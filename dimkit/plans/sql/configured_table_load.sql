-- Configured load of subscriber_extracts for 2025-01-01: its control row asks for a Type 2
-- load keyed on subscriber_id with the eight tracked columns, onto subscriber_history. Stated as
-- "close changed open versions, then insert a version for every key left with no open version".
-- An extract with a NULL or repeated key is rejected and returns no rows.
WITH src AS (
    SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01'
),
closed AS (
    SELECT h.* REPLACE (
        CASE WHEN h.active_flag = 1 AND EXISTS (
            SELECT 1 FROM src s WHERE s.subscriber_id = h.subscriber_id AND (
                h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id
                OR h.status <> s.status OR h.region_code <> s.region_code
                OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services))
        THEN DATE '2025-01-01' ELSE h.effective_end_date END AS effective_end_date,
        CASE WHEN h.active_flag = 1 AND EXISTS (
            SELECT 1 FROM src s WHERE s.subscriber_id = h.subscriber_id AND (
                h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id
                OR h.status <> s.status OR h.region_code <> s.region_code
                OR h.credit_limit <> s.credit_limit OR h.address <> s.address OR h.services <> s.services))
        THEN 0 ELSE h.active_flag END AS active_flag)
    FROM subscriber_history h
)
SELECT * FROM closed WHERE (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM src)
UNION ALL
SELECT s.subscriber_id, s.msisdn, s.account_id, NULL::VARCHAR, NULL::VARCHAR, s.plan_id, s.status,
       s.region_code, s.credit_limit, s.address, s.services, NULL::BOOLEAN, NULL::BOOLEAN,
       NULL::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::TIMESTAMP,
       DATE '2025-01-01', DATE '9999-12-31', 1
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM closed c WHERE c.subscriber_id = s.subscriber_id AND c.active_flag = 1)
  AND (SELECT count(*) FILTER (WHERE subscriber_id IS NULL) = 0 AND count(subscriber_id) = count(DISTINCT subscriber_id) FROM src)
