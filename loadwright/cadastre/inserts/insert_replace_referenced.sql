WITH sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), offered AS (
    SELECT * FROM sent_springs
    WHERE same_id = 1 AND same_no = 1
        AND t_basket IN (SELECT t_id FROM basket_registry)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
), lost AS (
    SELECT * FROM springs ANTI JOIN offered USING (t_id)
), orphans AS (
    SELECT lost.t_basket FROM readings JOIN lost ON lost.t_id = readings.spring
), counts AS (
    SELECT b.t_id AS t_basket,
        (SELECT count(*) FROM springs s WHERE s.t_basket = b.t_id) AS rows_before,
        (SELECT count(*) FROM offered s WHERE s.t_basket = b.t_id) AS rows_offered,
        (SELECT count(*) FROM lost s WHERE s.t_basket = b.t_id) AS lost_springs,
        (SELECT count(*) FROM orphans s WHERE s.t_basket = b.t_id) AS orphaned_readings,
        NOT EXISTS (FROM orphans) AS is_replaced
    FROM basket_registry b
)
SELECT * EXCLUDE (is_replaced), if(is_replaced, rows_offered, rows_before) AS rows_after,
    is_replaced
FROM counts
