-- Each table named in the control table with the outcome of resolving its single active
-- dimension row, the strategy when exactly one row counts, and the trimmed column lists.
WITH g AS (
    SELECT table_name,
           count(*) FILTER (WHERE is_active = 'Y' AND dim_or_fact = 'dim') AS n,
           max({'s': scd1_or_scd2, 'i': is_scd, 'k': key_columns, 't': non_key_columns})
               FILTER (WHERE is_active = 'Y' AND dim_or_fact = 'dim') AS r
    FROM load_control GROUP BY table_name
),
lists AS (
    SELECT *,
        list_transform(string_split(r.k, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS keys,
        list_transform(string_split(r.t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tracked
    FROM g
),
o AS (
    SELECT *, CASE
        WHEN n = 0 THEN 'no_match'
        WHEN n > 1 THEN 'several'
        WHEN r.s IS NULL OR r.s NOT IN ('scd1', 'scd2') THEN 'bad_strategy'
        WHEN r.i IS NULL OR r.i <> 'Y' THEN 'skip'
        WHEN r.k IS NULL OR r.t IS NULL OR list_contains(keys, '') OR list_contains(tracked, '') THEN 'bad_columns'
        ELSE 'load' END AS outcome
    FROM lists
)
SELECT table_name, outcome, CASE WHEN n = 1 THEN r.s END AS strategy,
       CASE WHEN outcome = 'load' THEN keys END AS key_columns,
       CASE WHEN outcome = 'load' THEN tracked END AS tracked_columns
FROM o
