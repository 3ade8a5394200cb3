WITH covered AS (
    SELECT t_basket FROM spring_mirror WHERE t_basket IN (SELECT t_id FROM basket_registry)
), remaining AS (
    FROM springs ANTI JOIN covered USING (t_basket)
), sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), reloaded AS (
    SELECT * FROM sent_springs
    WHERE same_id = 1 AND same_no = 1
        AND t_basket IN (SELECT t_id FROM basket_registry)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
        AND t_id NOT IN (SELECT t_id FROM remaining)
        AND spring_no NOT IN (SELECT spring_no FROM remaining)
), afterwards AS (
    SELECT t_id, t_basket, spring_no, spring_name, review, false AS is_reloaded FROM remaining
    UNION ALL SELECT t_id, t_basket, spring_no, spring_name, 'open', true FROM reloaded
)
SELECT *, (SELECT count(*) FROM readings WHERE spring = s.t_id) AS reading_count FROM afterwards s
