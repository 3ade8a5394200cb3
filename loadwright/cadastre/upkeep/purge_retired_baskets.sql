WITH datasets AS (
    FROM dataset_registry ANTI JOIN dataset_config USING (t_id)
), baskets AS (
    FROM basket_registry b
    WHERE NOT EXISTS (FROM basket_config c WHERE c.t_id = b.t_id)
        OR dataset IN (SELECT t_id FROM datasets)
), their_springs AS (
    FROM springs WHERE t_basket IN (SELECT t_id FROM baskets)
)
SELECT 'basket_registry' AS table_name, t_id, dataset AS parent_id FROM baskets
UNION ALL SELECT 'dataset_registry', t_id, NULL FROM datasets
UNION ALL SELECT 'springs', t_id, t_basket FROM their_springs
UNION ALL SELECT 'readings', t_id, spring FROM readings
WHERE spring IN (SELECT t_id FROM their_springs)
