WITH sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
), sound AS (
    SELECT * FROM sent_readings
    WHERE t_id IS NOT NULL AND metric IS NOT NULL AND same_key <= 1
        AND spring IN (SELECT t_id FROM springs)
)
SELECT r.t_id, spring, metric, measured_at,
    coalesce(m.amount, r.amount) AS amount,
    coalesce(m.verified, r.verified) AS verified,
    r.origin, r.note
FROM readings r LEFT JOIN sound m USING (spring, metric, measured_at)
UNION ALL
SELECT t_id, spring, metric, measured_at, amount, verified, origin, 'n/a'
FROM sound ANTI JOIN readings USING (spring, metric, measured_at)
WHERE same_id = 1 AND t_id NOT IN (SELECT t_id FROM readings)
