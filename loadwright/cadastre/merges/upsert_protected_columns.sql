WITH model AS (
    FROM spring_mirror QUALIFY count(spring_no) OVER (PARTITION BY spring_no) = 1
)
SELECT spring_no, s.t_id, s.t_ili_tid, s.origin,
    coalesce(m.spring_name, s.spring_name) AS spring_name
FROM springs s LEFT JOIN model m USING (spring_no)
UNION ALL
SELECT spring_no, t_id, t_ili_tid, origin, spring_name
FROM model ANTI JOIN springs USING (spring_no)
