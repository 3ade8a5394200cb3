WITH held AS (
    SELECT 'dataset_registry' AS table_name, t_id FROM dataset_registry
    UNION ALL SELECT 'basket_registry', t_id FROM basket_registry
    UNION ALL SELECT 'spring_kinds', t_id FROM spring_kinds
    UNION ALL SELECT 'springs', t_id FROM springs
    UNION ALL SELECT 'readings', t_id FROM readings
), holders AS (
    SELECT *, true AS is_stored FROM held
    UNION ALL SELECT 'dataset_registry', t_id, false FROM dataset_config
    UNION ALL SELECT 'basket_registry', t_id, false FROM basket_config
    UNION ALL SELECT 'springs', t_id, false FROM spring_mirror
    UNION ALL SELECT 'readings', t_id, false FROM reading_mirror
)
SELECT t_id,
    string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names,
    count(*) AS row_count,
    count(DISTINCT table_name) FILTER (is_stored) > 1 AS already_stored
FROM holders WHERE t_id IS NOT NULL
GROUP BY t_id HAVING count(DISTINCT table_name) > 1
