-- Subscribers open in the stored history or seen in any extract that the latest extract lacks,
-- with the latest extract date that had them.
WITH keys AS (
    SELECT subscriber_id FROM subscriber_history WHERE active_flag = 1 AND subscriber_id IS NOT NULL
    UNION SELECT subscriber_id FROM subscriber_extracts WHERE subscriber_id IS NOT NULL
),
seen AS (SELECT subscriber_id, max(extract_date) AS last_seen FROM subscriber_extracts GROUP BY 1)
SELECT k.subscriber_id, s.last_seen
FROM keys k LEFT JOIN seen s ON s.subscriber_id = k.subscriber_id
WHERE s.last_seen IS NULL OR s.last_seen <> (SELECT max(extract_date) FROM subscriber_extracts)
