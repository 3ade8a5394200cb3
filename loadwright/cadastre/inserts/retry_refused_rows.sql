WITH sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), new_springs AS (
    SELECT * FROM sent_springs
    WHERE same_id = 1 AND same_no = 1
        AND t_basket IN (SELECT t_id FROM basket_registry)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
        AND t_id NOT IN (SELECT t_id FROM springs)
        AND spring_no NOT IN (SELECT spring_no FROM springs)
), quarantined AS (
    SELECT DISTINCT message_no, spring_no FROM reading_feed ANTI JOIN springs USING (spring_no)
)
SELECT message_no, spring_no, t_id IS NOT NULL AS is_released, t_id AS spring
FROM quarantined LEFT JOIN new_springs USING (spring_no)
