WITH variants AS (
    SELECT *, count(*) AS copies FROM reading_mirror GROUP BY ALL
), per_key (candidate, has_null, holders, forms, matches) AS (
    SELECT 't_id', t_id IS NULL,
        sum(copies), count(*), count(is_stored)
    FROM variants
    NATURAL LEFT JOIN (SELECT DISTINCT t_id, true AS is_stored FROM readings)
    GROUP BY t_id
    UNION ALL VALUES ('t_id', true, 0, 0, 0)
    UNION ALL
    SELECT 'spring,metric', spring IS NULL OR metric IS NULL,
        sum(copies), count(*), count(is_stored)
    FROM variants
    NATURAL LEFT JOIN (SELECT DISTINCT spring, metric, true AS is_stored FROM readings)
    GROUP BY spring, metric
    UNION ALL VALUES ('spring,metric', true, 0, 0, 0)
    UNION ALL
    SELECT 'spring,measured_at', spring IS NULL OR measured_at IS NULL,
        sum(copies), count(*), count(is_stored)
    FROM variants
    NATURAL LEFT JOIN (SELECT DISTINCT spring, measured_at, true AS is_stored FROM readings)
    GROUP BY spring, measured_at
    UNION ALL VALUES ('spring,measured_at', true, 0, 0, 0)
    UNION ALL
    SELECT 'spring,metric,measured_at', spring IS NULL OR metric IS NULL OR measured_at IS NULL,
        sum(copies), count(*), count(is_stored)
    FROM variants
    NATURAL LEFT JOIN (SELECT DISTINCT spring, metric, measured_at, true AS is_stored FROM readings)
    GROUP BY spring, metric, measured_at
    UNION ALL VALUES ('spring,metric,measured_at', true, 0, 0, 0)
)
SELECT candidate,
    sum(if(has_null, holders, 0))::BIGINT AS null_key_rows,
    count(*) FILTER (NOT has_null) AS distinct_keys,
    count(*) FILTER (NOT has_null AND holders > 1) AS repeated_keys,
    count(*) FILTER (NOT has_null AND forms > 1) AS conflicting_keys,
    max(if(has_null, 0, holders))::BIGINT AS largest_group,
    count(*) FILTER (matches > 0) AS matched_keys
FROM per_key GROUP BY candidate
