SELECT t_id, datasetname, false AS is_new FROM dataset_registry
UNION ALL
SELECT t_id, datasetname, true FROM dataset_config
QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
    AND t_id NOT IN (SELECT t_id FROM dataset_registry)
