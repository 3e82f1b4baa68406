-- Text values of msisdn, status and region_code that changed between consecutive extracts only by
-- case, white space or a leading 00 instead of +.
WITH dates AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS pos
               FROM (SELECT DISTINCT extract_date FROM subscriber_extracts)),
single AS (
    SELECT s.subscriber_id, s.extract_date, d.pos, any_value(s) AS r
    FROM (SELECT DISTINCT * FROM subscriber_extracts WHERE subscriber_id IS NOT NULL) s JOIN dates d USING (extract_date)
    GROUP BY ALL HAVING count(*) = 1
),
pairs AS (
    SELECT c.subscriber_id, c.extract_date, p.r AS prev, c.r AS cur
    FROM single c JOIN single p ON p.subscriber_id = c.subscriber_id AND p.pos = c.pos - 1
),
cols AS (
    SELECT subscriber_id, extract_date, 'msisdn' AS column_name, prev.msisdn AS a, cur.msisdn AS b FROM pairs
    UNION ALL SELECT subscriber_id, extract_date, 'status', prev.status, cur.status FROM pairs
    UNION ALL SELECT subscriber_id, extract_date, 'region_code', prev.region_code, cur.region_code FROM pairs
)
SELECT subscriber_id, extract_date, column_name FROM cols
WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
  AND regexp_replace(regexp_replace(lower(a), '\s+', '', 'g'), '^00', '+')
    = regexp_replace(regexp_replace(lower(b), '\s+', '', 'g'), '^00', '+')
