-- Landing times per subscriber extract, landing order, whether a later extract landed first,
-- and rows that landed more than 24 hours after the first.
WITH d AS (
    SELECT extract_date, min(ingested_at) AS first_landed, max(ingested_at) AS last_landed, count(*) AS row_count
    FROM subscriber_extracts GROUP BY extract_date
)
SELECT d.extract_date, d.first_landed, d.last_landed, d.row_count,
       CAST(rank() OVER (ORDER BY d.first_landed) AS INTEGER) AS landing_rank,
       EXISTS (SELECT 1 FROM d e WHERE e.extract_date > d.extract_date AND e.first_landed < d.first_landed) AS back_dated,
       (SELECT count(*) FROM subscriber_extracts s
        WHERE s.extract_date = d.extract_date AND s.ingested_at > d.first_landed + INTERVAL 24 HOUR) AS late_rows
FROM d
