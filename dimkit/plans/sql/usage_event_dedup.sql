-- One row per usage event: the copy with the latest received_ts.
SELECT * FROM (SELECT DISTINCT * FROM usage_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts DESC) = 1
