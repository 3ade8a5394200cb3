WITH counter AS (
    SELECT 1 + (SELECT count(*) FROM dataset_config) AS seeded_once,
        1 + (SELECT count(*) FROM dataset_config) + (SELECT count(*) FROM basket_config) AS seeded,
        (SELECT max(t_id) + 1 FROM spring_mirror) AS past_springs,
        (SELECT max(t_id) + 1 FROM reading_mirror) AS past_readings
), steps AS (
    SELECT 1 AS step_no, 'dataset_config' AS source_name, seeded_once AS next_key FROM counter
    UNION ALL SELECT 2, 'basket_config', seeded FROM counter
    UNION ALL SELECT 3, 'spring_mirror', coalesce(past_springs, seeded) FROM counter
    UNION ALL SELECT 4, 'reading_mirror', coalesce(past_readings, past_springs, seeded) FROM counter
), used AS (
    SELECT 0 AS since, t_id FROM spring_kinds
    UNION SELECT 1, t_id FROM dataset_config
    UNION SELECT 2, t_id FROM basket_config
    UNION SELECT 3, t_id FROM spring_mirror
    UNION SELECT 4, t_id FROM reading_mirror
)
SELECT step_no, source_name, next_key,
    next_key < lag(next_key, 1, 1) OVER (ORDER BY step_no) AS moved_back,
    coalesce(max(t_id) + 1, 1) AS safe_key,
    count(DISTINCT t_id) FILTER (t_id >= next_key) AS keys_at_risk
FROM steps LEFT JOIN used ON since <= step_no
GROUP BY step_no, source_name, next_key
