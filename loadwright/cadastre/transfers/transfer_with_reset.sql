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
        AND t_basket IN (SELECT t_id FROM baskets)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
), listing AS (
    SELECT 'dataset_registry' AS table_name, t_id, NULL AS parent_id, datasetname AS row_label
    FROM datasets
    UNION ALL SELECT 'basket_registry', t_id, dataset_t_id, topic FROM baskets
    UNION ALL SELECT 'spring_kinds', t_id, NULL, code FROM spring_kinds
    UNION ALL SELECT 'springs', t_id, t_basket, spring_no FROM new_springs
    UNION ALL SELECT 'readings', t_id, spring, metric FROM sent_readings
    WHERE same_id = 1 AND same_key <= 1 AND metric IS NOT NULL
        AND spring IN (SELECT t_id FROM new_springs)
)
SELECT *, max(t_id) OVER () + 1 AS next_key FROM listing
