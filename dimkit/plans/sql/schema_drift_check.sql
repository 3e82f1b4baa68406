-- The columns of subscriber_extracts and plan_extracts against the names in their counted control
-- rows (is_active 'Y', dim_or_fact 'dim'): role, Spark type name, and the problem a load would hit.
WITH cols AS (
    SELECT table_name, column_name,
        CASE data_type
            WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'VARCHAR[]' THEN 'array<string>'
            ELSE lower(replace(replace(replace(replace(replace(
                regexp_replace(data_type, '^STRUCT\((.*)\)$', 'struct<\1>'),
                ' VARCHAR', ':string'), ' INTEGER', ':int'), ' BOOLEAN', ':boolean'), ' BIGINT', ':bigint'), ', ', ','))
        END AS data_type,
        data_type LIKE 'MAP%' OR data_type = 'VARIANT' AS uncomparable
    FROM information_schema.columns
    WHERE table_name IN ('subscriber_extracts', 'plan_extracts')
),
named AS (
    SELECT table_name, unnest(string_split(key_columns, ',')) AS name, 0 AS r
    FROM load_control WHERE is_active = 'Y' AND dim_or_fact = 'dim'
    UNION ALL
    SELECT table_name, unnest(string_split(non_key_columns, ',')), 1
    FROM load_control WHERE is_active = 'Y' AND dim_or_fact = 'dim'
),
listed AS (
    SELECT table_name, regexp_replace(name, '^\s+|\s+$', '', 'g') AS column_name, min(r) AS r
    FROM named WHERE table_name IN ('subscriber_extracts', 'plan_extracts') GROUP BY ALL
)
SELECT coalesce(c.table_name, l.table_name) AS table_name, coalesce(c.column_name, l.column_name) AS column_name,
    CASE l.r WHEN 0 THEN 'key' WHEN 1 THEN 'tracked' ELSE 'unlisted' END AS role,
    c.data_type,
    CASE WHEN l.r IS NOT NULL AND c.data_type IS NULL THEN 'missing'
         WHEN coalesce(c.column_name, l.column_name) IN ('effective_start_date', 'effective_end_date', 'active_flag') THEN 'reserved'
         WHEN l.r IS NOT NULL AND c.uncomparable THEN 'not_comparable' END AS problem
FROM cols c FULL JOIN listed l ON c.table_name = l.table_name AND c.column_name = l.column_name
