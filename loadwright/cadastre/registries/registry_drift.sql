WITH registered AS (
    SELECT 'basket_registry' AS table_name, t_id, topic AS caption, dataset FROM basket_registry
    UNION ALL SELECT 'dataset_registry', t_id, datasetname, NULL FROM dataset_registry
), configured AS (
    SELECT table_name, t_id, count(*) AS entries, min(caption) AS caption, min(dataset) AS dataset
    FROM (
        SELECT 'basket_registry' AS table_name, t_id, topic AS caption, dataset_t_id AS dataset
        FROM basket_config
        UNION ALL SELECT 'dataset_registry', t_id, datasetname, NULL FROM dataset_config
    )
    WHERE t_id IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, t_id,
    CASE WHEN entries > 1 THEN 'ambiguous'
        WHEN r.t_id IS NULL THEN 'added'
        WHEN c.t_id IS NULL THEN 'dropped'
        WHEN r.caption IS DISTINCT FROM c.caption OR r.dataset IS DISTINCT FROM c.dataset
            THEN 'changed'
        ELSE 'same' END AS outcome,
    r.caption AS stored_label,
    if(entries = 1, c.caption, NULL) AS config_label
FROM registered r FULL JOIN configured c USING (table_name, t_id)
