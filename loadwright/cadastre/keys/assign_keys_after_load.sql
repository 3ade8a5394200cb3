SELECT t_id, spring, metric, measured_at, false AS is_generated
FROM reading_mirror WHERE t_id IS NOT NULL
UNION ALL
SELECT (SELECT greatest(max(t_id), 0) FROM reading_mirror)
        + row_number() OVER (ORDER BY spring NULLS LAST, metric NULLS LAST, measured_at NULLS LAST),
    spring, metric, measured_at, true
FROM reading_mirror WHERE t_id IS NULL
