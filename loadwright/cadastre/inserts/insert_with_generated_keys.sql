WITH top AS (
    SELECT greatest(max(t_id), 0) AS t_id
    FROM (
        SELECT t_id FROM dataset_registry UNION ALL SELECT t_id FROM basket_registry
        UNION ALL SELECT t_id FROM spring_kinds UNION ALL SELECT t_id FROM springs
        UNION ALL SELECT t_id FROM readings
    )
), messages AS (
    SELECT m.*, s.t_id AS spring
    FROM (SELECT DISTINCT * FROM reading_feed) m JOIN springs s USING (spring_no)
    WHERE metric IS NOT NULL
    QUALIFY count(measured_at) OVER (PARTITION BY s.t_id, metric, measured_at) <= 1
)
SELECT * FROM readings
UNION ALL
SELECT (FROM top) + row_number() OVER (ORDER BY message_no),
    spring, metric, measured_at, amount, verified, origin, 'n/a'
FROM messages ANTI JOIN readings USING (spring, metric, measured_at)
