SELECT spring, metric, measured_at,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS source_rows
FROM (
    SELECT spring, metric, measured_at, true AS is_stored FROM readings
    UNION ALL SELECT spring, metric, measured_at, false FROM reading_mirror
)
WHERE spring IS NOT NULL AND metric IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
