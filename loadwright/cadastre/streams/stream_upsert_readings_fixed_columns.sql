WITH net AS (
    SELECT s.t_id AS spring, metric, measured_at,
        last(amount ORDER BY message_no) FILTER (amount IS NOT NULL) AS amount,
        last(verified ORDER BY message_no) FILTER (verified IS NOT NULL) AS verified,
        first(m.origin ORDER BY message_no) AS origin
    FROM reading_feed m JOIN springs s USING (spring_no)
    WHERE metric IS NOT NULL
    GROUP BY s.t_id, metric, measured_at, if(measured_at IS NULL, message_no, NULL)
)
SELECT spring, metric, measured_at,
    coalesce(m.amount, r.amount) AS amount,
    coalesce(m.verified, r.verified) AS verified,
    if(r.t_id IS NULL, m.origin, r.origin) AS origin,
    if(r.t_id IS NULL, 'n/a', r.note) AS note,
    r.t_id AS stored_t_id
FROM readings r FULL JOIN net m USING (spring, metric, measured_at)
