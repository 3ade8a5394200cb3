SELECT t_id, coalesce(m.spring, r.spring) AS spring, coalesce(m.metric, r.metric) AS metric,
    coalesce(m.measured_at, r.measured_at) AS measured_at, coalesce(m.amount, r.amount) AS amount,
    coalesce(m.verified, r.verified) AS verified, coalesce(m.origin, r.origin) AS origin,
    if(r.t_id IS NULL, 'n/a', r.note) AS note, r.t_id IS NULL AS is_new
FROM readings r
FULL JOIN (FROM reading_mirror QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1) m USING (t_id)
