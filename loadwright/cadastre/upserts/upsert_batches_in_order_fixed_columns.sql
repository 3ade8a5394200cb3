WITH sound_batches AS (
    SELECT batch_no
    FROM spring_patches p LEFT JOIN basket_registry b ON b.t_id = p.t_basket
    GROUP BY batch_no
    HAVING count(DISTINCT spring_no) = count(*) AND count(b.t_id) = count(*)
), net AS (
    SELECT spring_no,
        last(t_basket ORDER BY batch_no) FILTER (t_basket IS NOT NULL) AS t_basket,
        last(spring_name ORDER BY batch_no) FILTER (spring_name IS NOT NULL) AS spring_name,
        last(flow_lpm ORDER BY batch_no) FILTER (flow_lpm IS NOT NULL) AS flow_lpm,
        last(in_use ORDER BY batch_no) FILTER (in_use IS NOT NULL) AS in_use,
        last(note ORDER BY batch_no) FILTER (note IS NOT NULL) AS note,
        first(origin ORDER BY batch_no) AS origin
    FROM spring_patches SEMI JOIN sound_batches USING (batch_no)
    GROUP BY spring_no
)
SELECT spring_no,
    coalesce(p.t_basket, s.t_basket) AS t_basket,
    coalesce(p.spring_name, s.spring_name) AS spring_name,
    coalesce(p.flow_lpm, s.flow_lpm) AS flow_lpm,
    coalesce(p.in_use, s.in_use) AS in_use,
    if(s.t_id IS NULL, p.origin, s.origin) AS origin,
    if(s.t_id IS NULL, 'open', s.review) AS review,
    coalesce(p.note, s.note) AS note,
    s.t_id IS NULL AS is_new
FROM springs s FULL JOIN net p USING (spring_no)
