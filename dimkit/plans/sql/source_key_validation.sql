-- Per subscriber extract: rows, NULL-key rows, repeated keys, keys with differing rows, and
-- whether it may be loaded.
WITH k AS (
    SELECT extract_date, subscriber_id, count(*) AS n, count(DISTINCT s) AS distinct_rows
    FROM (SELECT extract_date, subscriber_id, s AS s FROM subscriber_extracts s) GROUP BY ALL
)
SELECT extract_date, sum(n)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (WHERE subscriber_id IS NULL), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE subscriber_id IS NOT NULL AND n > 1) AS repeated_keys,
       count(*) FILTER (WHERE subscriber_id IS NOT NULL AND distinct_rows > 1) AS conflicting_keys,
       coalesce(sum(n) FILTER (WHERE subscriber_id IS NULL), 0) = 0
           AND count(*) FILTER (WHERE subscriber_id IS NOT NULL AND n > 1) = 0 AS accepted
FROM k GROUP BY extract_date
