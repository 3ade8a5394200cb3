WITH per_key AS (
    SELECT metric, count(*) FILTER (is_stored) AS held, count(*) FILTER (NOT is_stored) AS sent
    FROM (
        SELECT spring, metric, measured_at, true AS is_stored FROM readings
        UNION ALL SELECT spring, metric, measured_at, false FROM reading_mirror
    )
    WHERE spring IS NOT NULL AND metric IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY spring, metric, measured_at
)
SELECT metric, sum(sent)::BIGINT AS source_rows, sum(held)::BIGINT AS stored_rows,
    count(*) FILTER (sent > 0 AND held > 0) AS matched_keys,
    count(*) FILTER (held = 0) AS new_keys,
    count(*) AS all_keys
FROM per_key GROUP BY metric
