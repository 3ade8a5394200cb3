WITH model AS (
    FROM reading_mirror QUALIFY count(*) OVER (PARTITION BY spring, metric, measured_at) = 1
), pairs AS (
    SELECT m, r FROM model m JOIN readings r USING (spring, metric, measured_at)
), cells AS (
    SELECT 'origin' AS column_name, m.origin AS sent, r.origin AS held FROM pairs
    UNION ALL SELECT 't_id', m.t_id::TEXT, r.t_id::TEXT FROM pairs
    UNION ALL SELECT 'amount', m.amount::TEXT, r.amount::TEXT FROM pairs
    UNION ALL SELECT 'verified', m.verified::TEXT, r.verified::TEXT FROM pairs
), effects AS (
    SELECT column_name,
        CASE WHEN sent IS NOT DISTINCT FROM held THEN 'same'
            WHEN sent IS NULL THEN 'kept'
            WHEN column_name IN ('t_id', 'origin') THEN 'blocked'
            WHEN held IS NULL THEN 'filled'
            ELSE 'overwritten' END AS effect
    FROM cells
    UNION ALL VALUES ('t_id', NULL), ('origin', NULL), ('amount', NULL), ('verified', NULL)
)
SELECT column_name,
    count(*) FILTER (effect = 'same') AS same_rows,
    count(*) FILTER (effect = 'kept') AS kept_rows,
    count(*) FILTER (effect = 'blocked') AS blocked_rows,
    count(*) FILTER (effect = 'filled') AS filled_rows,
    count(*) FILTER (effect = 'overwritten') AS overwritten_rows
FROM effects GROUP BY column_name
