WITH top AS (
    SELECT greatest(max(t_id), 0) AS t_id
    FROM (
        SELECT t_id FROM dataset_registry UNION ALL SELECT t_id FROM basket_registry
        UNION ALL SELECT t_id FROM spring_kinds UNION ALL SELECT t_id FROM springs
        UNION ALL SELECT t_id FROM readings
    )
), blocks AS (
    SELECT origin, count(DISTINCT message_no) AS key_count,
        (sum(key_count) OVER (ORDER BY origin NULLS LAST))::BIGINT AS taken
    FROM reading_feed GROUP BY origin
)
SELECT origin, key_count, (FROM top) + taken - key_count + 1 AS first_key,
    (FROM top) + taken AS last_key
FROM blocks
