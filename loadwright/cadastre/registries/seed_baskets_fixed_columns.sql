SELECT t_id, dataset, topic, attachmentkey, domains, false AS is_new FROM basket_registry
UNION ALL
SELECT t_id, dataset_t_id, topic, '-', NULL, true FROM basket_config
QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
    AND t_id NOT IN (SELECT t_id FROM basket_registry)
    AND topic IS NOT NULL
    AND (dataset_t_id IS NULL OR dataset_t_id IN (SELECT t_id FROM dataset_registry))
