-- Key-by-key tracked-column differences between the 2025-01-01 and 2025-02-01 subscriber extracts.
WITH a AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01' AND subscriber_id IS NOT NULL),
b AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-02-01' AND subscriber_id IS NOT NULL),
ka AS (SELECT subscriber_id, count(*) AS n, any_value(a) AS r FROM a GROUP BY 1),
kb AS (SELECT subscriber_id, count(*) AS n, any_value(b) AS r FROM b GROUP BY 1),
j AS (
    SELECT coalesce(ka.subscriber_id, kb.subscriber_id) AS subscriber_id, ka.n AS na, kb.n AS nb,
        list_filter([
            CASE WHEN ka.r.msisdn IS DISTINCT FROM kb.r.msisdn THEN 'msisdn' END,
            CASE WHEN ka.r.account_id IS DISTINCT FROM kb.r.account_id THEN 'account_id' END,
            CASE WHEN ka.r.plan_id IS DISTINCT FROM kb.r.plan_id THEN 'plan_id' END,
            CASE WHEN ka.r.status IS DISTINCT FROM kb.r.status THEN 'status' END,
            CASE WHEN ka.r.region_code IS DISTINCT FROM kb.r.region_code THEN 'region_code' END,
            CASE WHEN ka.r.credit_limit IS DISTINCT FROM kb.r.credit_limit THEN 'credit_limit' END,
            CASE WHEN ka.r.address IS DISTINCT FROM kb.r.address THEN 'address' END,
            CASE WHEN ka.r.services IS DISTINCT FROM kb.r.services THEN 'services' END], lambda x: x IS NOT NULL) AS cols
    FROM ka FULL JOIN kb ON ka.subscriber_id = kb.subscriber_id
),
c AS (
    SELECT subscriber_id, CASE WHEN na IS NULL THEN 'added' WHEN nb IS NULL THEN 'removed'
        WHEN na > 1 OR nb > 1 THEN 'ambiguous' WHEN len(cols) > 0 THEN 'changed' END AS change, cols
    FROM j
)
SELECT subscriber_id, change, CASE WHEN change = 'changed' THEN cols END AS changed_columns FROM c WHERE change IS NOT NULL
