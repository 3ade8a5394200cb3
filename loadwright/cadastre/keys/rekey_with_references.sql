WITH top AS (
    SELECT greatest(max(t_id), 0) AS t_id
    FROM (
        SELECT t_id FROM dataset_registry UNION ALL SELECT t_id FROM basket_registry
        UNION ALL SELECT t_id FROM spring_kinds UNION ALL SELECT t_id FROM springs
        UNION ALL SELECT t_id FROM readings
    )
), sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), usable_springs AS (
    SELECT m.t_id, m.feeds, s.t_id AS stored_key
    FROM sent_springs m LEFT JOIN springs s USING (spring_no)
    WHERE same_id = 1 AND same_no = 1
), usable AS (
    SELECT 'springs' AS table_name, t_id AS working_key, feeds AS named, stored_key
    FROM usable_springs
    UNION ALL
    SELECT 'readings', t_id, spring, NULL FROM reading_mirror
    QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1
        AND spring IN (SELECT t_id FROM usable_springs)
), keyed AS (
    SELECT *, coalesce(stored_key, (FROM top) + row_number() OVER new_rows) AS t_id
    FROM usable
    WINDOW new_rows AS (PARTITION BY stored_key IS NULL ORDER BY table_name DESC, working_key)
)
SELECT k.table_name, k.working_key, k.t_id, parent.t_id AS ref_key
FROM keyed k
LEFT JOIN keyed parent ON parent.table_name = 'springs' AND parent.working_key = k.named
