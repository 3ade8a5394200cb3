WITH sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
), new_springs AS (
    SELECT * FROM sent_springs
    WHERE same_id = 1 AND same_no = 1
        AND t_basket IN (SELECT t_id FROM basket_registry)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
        AND t_id NOT IN (SELECT t_id FROM springs)
        AND spring_no NOT IN (SELECT spring_no FROM springs)
), new_readings AS (
    SELECT * FROM sent_readings
    ANTI JOIN readings USING (spring, metric, measured_at)
    WHERE same_id = 1 AND same_key <= 1 AND metric IS NOT NULL
        AND t_id NOT IN (SELECT t_id FROM readings)
        AND spring IN (SELECT t_id FROM springs UNION ALL SELECT t_id FROM new_springs)
), tagged AS (
    SELECT 'springs' AS table_name, 'stored' AS place, t_id FROM springs
    UNION ALL SELECT 'springs', 'sent', NULL FROM spring_mirror
    UNION ALL SELECT 'springs', 'added', t_id FROM new_springs
    UNION ALL SELECT 'readings', 'stored', t_id FROM readings
    UNION ALL SELECT 'readings', 'sent', NULL FROM reading_mirror
    UNION ALL SELECT 'readings', 'added', t_id FROM new_readings
    UNION ALL VALUES ('springs', NULL, NULL), ('readings', NULL, NULL)
)
SELECT table_name,
    count(*) FILTER (place = 'stored') AS rows_before,
    count(t_id) AS rows_after,
    count(*) FILTER (place = 'sent') - count(*) FILTER (place = 'added') AS rows_refused,
    max(t_id) AS max_t_id
FROM tagged GROUP BY table_name
