WITH top AS (
    SELECT greatest(max(t_id), 0) AS t_id
    FROM (
        SELECT t_id FROM dataset_registry UNION ALL SELECT t_id FROM basket_registry
        UNION ALL SELECT t_id FROM spring_kinds UNION ALL SELECT t_id FROM springs
        UNION ALL SELECT t_id FROM readings
    )
), sent_springs AS (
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
), listing AS (
    SELECT 'springs' AS table_name, t_id, t_basket AS parent_id, spring_no AS row_label,
        false AS is_new
    FROM springs
    UNION ALL SELECT 'springs', t_id, t_basket, spring_no, true FROM new_springs
    UNION ALL SELECT 'readings', t_id, spring, metric, false FROM readings
    UNION ALL SELECT 'readings', t_id, spring, metric, true FROM new_readings
)
SELECT *, greatest(max(t_id) OVER (), (FROM top)) + 1 AS next_key FROM listing
