WITH datasets AS (
    SELECT * FROM dataset_config QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
), baskets AS (
    SELECT * FROM basket_config
    QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
        AND topic IS NOT NULL
        AND (dataset_t_id IS NULL OR dataset_t_id IN (SELECT t_id FROM datasets))
), listing AS (
    SELECT 'basket_registry' AS table_name, t_id, topic AS row_label, dataset_t_id AS dataset,
        '-' AS attachmentkey
    FROM baskets
    UNION ALL SELECT 'dataset_registry', t_id, datasetname, NULL, NULL FROM datasets
    UNION ALL SELECT 'spring_kinds', t_id, code, NULL, NULL FROM spring_kinds
)
SELECT *, max(t_id) OVER () + 1 AS next_key FROM listing
