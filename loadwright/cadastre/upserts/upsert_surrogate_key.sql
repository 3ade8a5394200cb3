WITH merged AS (
    SELECT m.t_id,
        coalesce(m.spring, r.spring) AS spring,
        coalesce(m.metric, r.metric) AS metric,
        coalesce(m.measured_at, r.measured_at) AS measured_at,
        coalesce(m.amount, r.amount) AS amount,
        coalesce(m.verified, r.verified) AS verified,
        coalesce(m.origin, r.origin) AS origin,
        if(r.t_id IS NULL, 'n/a', r.note) AS note,
        m.metric IS NOT NULL AND m.spring IN (SELECT t_id FROM springs) AS is_complete,
        r.spring AS old_spring, r.metric AS old_metric, r.measured_at AS old_time
    FROM reading_mirror m LEFT JOIN readings r USING (t_id)
), judged AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key,
        spring = old_spring AND metric = old_metric AND measured_at = old_time AS stays,
        EXISTS (
            FROM readings r
            WHERE r.spring = m.spring AND r.metric = m.metric AND r.measured_at = m.measured_at
        ) AS is_taken
    FROM merged m
), accepted AS (
    SELECT t_id, spring, metric, measured_at, amount, verified, origin, note FROM judged
    WHERE is_complete AND same_id = 1 AND (stays OR (same_key <= 1 AND NOT is_taken))
)
SELECT * FROM readings ANTI JOIN accepted USING (t_id)
UNION ALL
SELECT * FROM accepted
