WITH sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), sound AS (
    SELECT * REPLACE (
        round(flow_lpm, 2)::DECIMAL(9, 2) AS flow_lpm, surveyed_on::DATE AS surveyed_on
    )
    FROM sent_springs
    WHERE t_id IS NOT NULL AND same_no = 1
        AND t_basket IN (SELECT t_id FROM basket_registry)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
)
SELECT spring_no, s.t_id,
    coalesce(m.t_basket, s.t_basket) AS t_basket,
    coalesce(m.t_ili_tid, s.t_ili_tid) AS t_ili_tid,
    coalesce(m.spring_name, s.spring_name) AS spring_name,
    coalesce(m.kind, s.kind) AS kind,
    coalesce(m.feeds, s.feeds) AS feeds,
    coalesce(m.flow_lpm, s.flow_lpm) AS flow_lpm,
    coalesce(m.altitude_m, s.altitude_m) AS altitude_m,
    s.in_use,
    coalesce(m.surveyed_on, s.surveyed_on) AS surveyed_on,
    s.origin, s.review,
    coalesce(m.note, s.note) AS note
FROM springs s LEFT JOIN sound m USING (spring_no)
UNION ALL
SELECT spring_no, t_id, t_basket, t_ili_tid, spring_name, kind, feeds, flow_lpm, altitude_m, NULL,
    surveyed_on, origin, 'open', note
FROM sound ANTI JOIN springs USING (spring_no)
WHERE same_id = 1 AND t_id NOT IN (SELECT t_id FROM springs)
