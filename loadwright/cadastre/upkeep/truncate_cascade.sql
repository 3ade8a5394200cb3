SELECT 'dataset_registry' AS table_name, false AS is_emptied, count(*) AS rows_before,
    count(*) AS rows_after
FROM dataset_registry
UNION ALL SELECT 'basket_registry', false, count(*), count(*) FROM basket_registry
UNION ALL SELECT 'spring_kinds', true, count(*), 0 FROM spring_kinds
UNION ALL SELECT 'springs', true, count(*), 0 FROM springs
UNION ALL SELECT 'readings', true, count(*), 0 FROM readings
