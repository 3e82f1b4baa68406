-- Hourly usage per event type: rows whose event_ts is more than 30 days before the greatest
-- event_ts of strictly earlier arrivals are dropped; of the rest, each event's first arrival counts.
WITH o AS (
    SELECT *, max(event_ts) OVER (ORDER BY received_ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior
    FROM usage_events
),
k AS (SELECT * FROM o WHERE prior IS NULL OR event_ts >= prior - INTERVAL 30 DAY),
f AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1)
SELECT date_trunc('hour', event_ts) AS window_start, event_type, count(*) AS events, sum(units) AS units,
       count(DISTINCT subscriber_id) AS subscribers
FROM f GROUP BY ALL
