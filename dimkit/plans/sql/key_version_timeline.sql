-- Each version of each non-NULL subscriber with its rank by (start, end), length and currency.
SELECT subscriber_id, effective_start_date, effective_end_date,
       CAST(rank() OVER (PARTITION BY subscriber_id ORDER BY effective_start_date, effective_end_date) AS INTEGER) AS version_number,
       CASE WHEN active_flag = 0 THEN CAST(effective_end_date - effective_start_date AS INTEGER) END AS duration_days,
       active_flag = 1 AS is_current, plan_id, status
FROM subscriber_history WHERE subscriber_id IS NOT NULL
