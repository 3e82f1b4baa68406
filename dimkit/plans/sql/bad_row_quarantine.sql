-- Quarantined distinct rows of the 2025-09-01 subscriber extract: NULL keys, and every distinct
-- row of a key that has two or more distinct rows.
WITH d AS (SELECT DISTINCT * FROM subscriber_extracts WHERE extract_date = DATE '2025-09-01'),
c AS (SELECT subscriber_id FROM d WHERE subscriber_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT *, 'null_key' AS reason FROM d WHERE subscriber_id IS NULL
UNION ALL
SELECT *, 'conflicting_key' AS reason FROM d WHERE subscriber_id IN (SELECT subscriber_id FROM c)
