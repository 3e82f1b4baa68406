-- Per subscriber and broken Type 2 rule, the number of occurrences; one row for NULL keys.
WITH r AS (
    SELECT *, lag(effective_end_date) OVER (PARTITION BY subscriber_id ORDER BY effective_start_date, effective_end_date) AS prev_end
    FROM subscriber_history WHERE subscriber_id IS NOT NULL
),
k AS (
    SELECT subscriber_id,
        count(*) FILTER (WHERE active_flag = 1) AS open_rows, count(*) AS all_rows,
        count(*) FILTER (WHERE effective_start_date = effective_end_date) AS empty_rows,
        count(*) FILTER (WHERE (active_flag = 1 AND effective_end_date <> DATE '9999-12-31')
                            OR (active_flag = 0 AND effective_end_date = DATE '9999-12-31')) AS mismatch,
        count(*) FILTER (WHERE prev_end < effective_start_date) AS n_gap,
        count(*) FILTER (WHERE prev_end > effective_start_date) AS n_overlap
    FROM r GROUP BY subscriber_id
)
SELECT subscriber_id, 'several_open' AS issue, open_rows AS n FROM k WHERE open_rows > 1
UNION ALL SELECT subscriber_id, 'no_open', all_rows FROM k WHERE open_rows = 0
UNION ALL SELECT subscriber_id, 'empty_interval', empty_rows FROM k WHERE empty_rows > 0
UNION ALL SELECT subscriber_id, 'flag_mismatch', mismatch FROM k WHERE mismatch > 0
UNION ALL SELECT subscriber_id, 'gap', n_gap FROM k WHERE n_gap > 0
UNION ALL SELECT subscriber_id, 'overlap', n_overlap FROM k WHERE n_overlap > 0
UNION ALL SELECT * FROM (SELECT NULL::BIGINT AS subscriber_id, 'null_key' AS issue, count(*) AS n
           FROM subscriber_history WHERE subscriber_id IS NULL) WHERE n > 0
