SELECT origin, count(*) FILTER (has_key) AS keyed_rows,
    count(DISTINCT (spring_no, metric, measured_at)) FILTER (has_key) AS distinct_keys
FROM (
    SELECT *, spring_no IS NOT NULL AND metric IS NOT NULL AND measured_at IS NOT NULL AS has_key
    FROM reading_feed
)
GROUP BY origin
