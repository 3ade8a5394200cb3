WITH top AS (
    SELECT greatest(max(t_id), 0)
    FROM (SELECT t_id FROM dataset_config UNION ALL SELECT t_id FROM basket_config)
)
SELECT spring_no, (FROM top) + row_number() OVER (ORDER BY spring_no) AS t_id
FROM (SELECT DISTINCT spring_no FROM spring_mirror WHERE spring_no IS NOT NULL)
