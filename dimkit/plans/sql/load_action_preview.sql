-- What a Type 2 load of the 2025-01-01 subscriber extract would do to each non-NULL key.
WITH src AS (SELECT * FROM subscriber_extracts WHERE extract_date = DATE '2025-01-01' AND subscriber_id IS NOT NULL),
sk AS (SELECT DISTINCT subscriber_id FROM src),
tk AS (SELECT subscriber_id, max(CASE WHEN active_flag = 1 THEN 1 ELSE 0 END) AS has_open
       FROM subscriber_history WHERE subscriber_id IS NOT NULL GROUP BY 1),
ck AS (SELECT DISTINCT h.subscriber_id FROM subscriber_history h JOIN src s ON s.subscriber_id = h.subscriber_id
       WHERE h.active_flag = 1 AND (h.msisdn <> s.msisdn OR h.account_id <> s.account_id OR h.plan_id <> s.plan_id
         OR h.status <> s.status OR h.region_code <> s.region_code OR h.credit_limit <> s.credit_limit
         OR h.address <> s.address OR h.services <> s.services))
SELECT coalesce(sk.subscriber_id, tk.subscriber_id) AS subscriber_id,
    CASE WHEN sk.subscriber_id IS NULL THEN 'missing'
         WHEN tk.subscriber_id IS NULL THEN 'new'
         WHEN tk.has_open = 0 THEN 'reopened'
         WHEN sk.subscriber_id IN (SELECT subscriber_id FROM ck) THEN 'changed'
         ELSE 'unchanged' END AS action
FROM sk FULL JOIN tk ON sk.subscriber_id = tk.subscriber_id
WHERE sk.subscriber_id IS NOT NULL OR tk.has_open = 1
