-- Current subscribers per (account, plan) and their share of the account's current subscribers.
WITH o AS (SELECT * FROM subscriber_history WHERE active_flag = 1 AND subscriber_id IS NOT NULL),
p AS (SELECT account_id, plan_id, count(DISTINCT subscriber_id) AS subscribers FROM o GROUP BY ALL),
a AS (SELECT account_id, count(DISTINCT subscriber_id) AS total FROM o GROUP BY ALL)
SELECT p.account_id, p.plan_id, p.subscribers, p.subscribers / a.total AS share
FROM p JOIN a ON p.account_id = a.account_id
