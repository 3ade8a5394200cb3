WITH sound AS (
    SELECT * FROM reading_mirror
    QUALIFY count(measured_at) OVER (PARTITION BY spring, metric, measured_at) <= 1
        AND metric IS NOT NULL AND spring IN (SELECT t_id FROM springs)
)
SELECT spring, metric, measured_at, coalesce(m.amount, r.amount) AS amount,
    coalesce(m.verified, r.verified) AS verified, coalesce(m.origin, r.origin) AS origin, r.note,
    r.t_id AS stored_t_id
FROM readings r LEFT JOIN sound m USING (spring, metric, measured_at)
UNION ALL
SELECT spring, metric, measured_at, amount, verified, origin, 'n/a', NULL
FROM sound ANTI JOIN readings USING (spring, metric, measured_at)
