WITH datasets AS (
    SELECT * FROM dataset_config QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
), baskets AS (
    SELECT * FROM basket_config
    QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
        AND topic IS NOT NULL
        AND (dataset_t_id IS NULL OR dataset_t_id IN (SELECT t_id FROM datasets))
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
), reloaded_springs AS (
    SELECT * FROM sent_springs
    WHERE same_id = 1 AND same_no = 1
        AND t_basket IN (SELECT t_id FROM baskets)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
), reloaded_readings AS (
    SELECT * FROM sent_readings
    WHERE same_id = 1 AND same_key <= 1 AND metric IS NOT NULL
        AND spring IN (SELECT t_id FROM reloaded_springs)
), loaded AS (
    SELECT false AS enable_transfer, 'springs' AS table_name, count(*) AS rows_loaded
    FROM new_springs
    UNION ALL SELECT false, 'readings', count(*) FROM new_readings
    UNION ALL SELECT true, 'springs', count(*) FROM reloaded_springs
    UNION ALL SELECT true, 'readings', count(*) FROM reloaded_readings
), sizes AS (
    SELECT 'springs' AS table_name, count(*) AS sent, (SELECT count(*) FROM springs) AS kept
    FROM spring_mirror
    UNION ALL SELECT 'readings', count(*), (SELECT count(*) FROM readings) FROM reading_mirror
)
SELECT loaded.*, sent - rows_loaded AS rows_refused,
    rows_loaded + if(enable_transfer, 0, kept) AS rows_after
FROM loaded JOIN sizes USING (table_name)
