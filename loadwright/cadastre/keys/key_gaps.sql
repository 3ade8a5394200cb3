WITH used AS (
    SELECT t_id FROM dataset_registry UNION SELECT t_id FROM basket_registry
    UNION SELECT t_id FROM spring_kinds UNION SELECT t_id FROM springs
    UNION SELECT t_id FROM readings
), neighbours AS (
    SELECT t_id, lag(t_id, 1, 0) OVER (ORDER BY t_id) AS below FROM used WHERE t_id >= 1
)
SELECT below + 1 AS first_key, t_id - 1 AS last_key, t_id - below - 1 AS key_count
FROM neighbours WHERE t_id - below > 1
