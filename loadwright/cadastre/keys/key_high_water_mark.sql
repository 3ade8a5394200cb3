WITH marks AS (
    SELECT 'dataset_registry' AS table_name, count(*) AS row_count, max(t_id) AS max_t_id
    FROM dataset_registry
    UNION ALL SELECT 'basket_registry', count(*), max(t_id) FROM basket_registry
    UNION ALL SELECT 'spring_kinds', count(*), max(t_id) FROM spring_kinds
    UNION ALL SELECT 'springs', count(*), max(t_id) FROM springs
    UNION ALL SELECT 'readings', count(*), max(t_id) FROM readings
)
SELECT *, greatest(max_t_id + 1, 1) AS next_key
FROM (FROM marks UNION ALL SELECT 'schema', sum(row_count)::BIGINT, max(max_t_id) FROM marks)
