WITH entries AS (
    SELECT 'dataset_config' AS config_name, * FROM dataset_config
    UNION ALL BY NAME
    SELECT 'basket_config' AS config_name, * FROM basket_config
), counted AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY config_name, t_id) AS in_own,
        count(t_id) OVER (PARTITION BY t_id) AS in_both,
        count(*) OVER () AS total
    FROM entries
), problems AS (
    SELECT *, 'missing_t_id' AS problem FROM counted WHERE t_id IS NULL
    UNION ALL SELECT *, 'repeated_t_id' FROM counted WHERE in_own > 1
    UNION ALL SELECT *, 'shared_t_id' FROM counted WHERE in_both > in_own
    UNION ALL SELECT *, 'beyond_counter' FROM counted WHERE t_id > total
    UNION ALL SELECT *, 'missing_topic' FROM counted
    WHERE config_name = 'basket_config' AND topic IS NULL
    UNION ALL SELECT *, 'unknown_dataset' FROM counted c
    WHERE dataset_t_id IS NOT NULL
        AND NOT EXISTS (FROM dataset_config d WHERE d.t_id = c.dataset_t_id)
)
SELECT config_name, entry_label, problem, t_id FROM problems
