-- Each run of consecutive extracts missing a subscriber between two extracts that contain it.
WITH dates AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS pos
               FROM (SELECT DISTINCT extract_date FROM subscriber_extracts)),
seen AS (SELECT DISTINCT s.subscriber_id, s.extract_date, d.pos
         FROM subscriber_extracts s JOIN dates d USING (extract_date) WHERE s.subscriber_id IS NOT NULL),
w AS (SELECT *, lag(pos) OVER (PARTITION BY subscriber_id ORDER BY pos) AS prev_pos,
             lag(extract_date) OVER (PARTITION BY subscriber_id ORDER BY pos) AS prev_date FROM seen)
SELECT subscriber_id, prev_date AS left_after, extract_date AS returned_on, CAST(pos - prev_pos - 1 AS INTEGER) AS missed
FROM w WHERE pos - prev_pos > 1
