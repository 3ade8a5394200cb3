WITH model AS (
    FROM spring_mirror QUALIFY count(spring_no) OVER (PARTITION BY spring_no) <= 1
)
SELECT spring_no,
    coalesce(m.t_id, s.t_id) AS t_id,
    coalesce(m.origin, s.origin) AS origin,
    s.t_id AS old_t_id,
    if(m.t_id <> s.t_id, (SELECT count(*) FROM readings WHERE spring = s.t_id), 0)
        AS stranded_readings
FROM springs s FULL JOIN model m USING (spring_no)
