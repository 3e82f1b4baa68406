-- Per tracked column, successor pairs (a closed version and a version of the same key starting
-- on its end date) whose values differ NULL-safely, and the number of all such pairs.
WITH h AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM subscriber_history),
p AS (
    SELECT a.msisdn IS DISTINCT FROM b.msisdn AS msisdn, a.account_id IS DISTINCT FROM b.account_id AS account_id,
           a.plan_id IS DISTINCT FROM b.plan_id AS plan_id, a.status IS DISTINCT FROM b.status AS status,
           a.region_code IS DISTINCT FROM b.region_code AS region_code,
           a.credit_limit IS DISTINCT FROM b.credit_limit AS credit_limit,
           a.address IS DISTINCT FROM b.address AS address, a.services IS DISTINCT FROM b.services AS services
    FROM h a JOIN h b
      ON a.subscriber_id = b.subscriber_id AND b.effective_start_date = a.effective_end_date
    WHERE a.active_flag = 0 AND a.row_no <> b.row_no
),
s AS (SELECT count(*) AS pairs, count(*) FILTER (WHERE msisdn) AS msisdn, count(*) FILTER (WHERE account_id) AS account_id,
             count(*) FILTER (WHERE plan_id) AS plan_id, count(*) FILTER (WHERE status) AS status,
             count(*) FILTER (WHERE region_code) AS region_code, count(*) FILTER (WHERE credit_limit) AS credit_limit,
             count(*) FILTER (WHERE address) AS address, count(*) FILTER (WHERE services) AS services FROM p)
SELECT 'msisdn' AS column_name, msisdn AS changes, pairs FROM s
UNION ALL SELECT 'account_id', account_id, pairs FROM s
UNION ALL SELECT 'plan_id', plan_id, pairs FROM s
UNION ALL SELECT 'status', status, pairs FROM s
UNION ALL SELECT 'region_code', region_code, pairs FROM s
UNION ALL SELECT 'credit_limit', credit_limit, pairs FROM s
UNION ALL SELECT 'address', address, pairs FROM s
UNION ALL SELECT 'services', services, pairs FROM s
