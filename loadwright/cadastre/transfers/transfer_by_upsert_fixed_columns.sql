WITH sent_springs AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(spring_no) OVER (PARTITION BY spring_no) AS same_no
    FROM spring_mirror
), sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
), accepted_springs AS (
    SELECT * FROM sent_springs
    WHERE same_id = 1 AND same_no = 1
        AND t_basket IN (SELECT t_id FROM basket_registry)
        AND (kind IS NULL OR kind IN (SELECT t_id FROM spring_kinds))
), accepted AS (
    SELECT s.t_id AS spring, a.spring_no, m.metric, m.measured_at, m.amount, m.verified
    FROM sent_readings m
    JOIN accepted_springs a ON a.t_id = m.spring
    LEFT JOIN springs s ON s.spring_no = a.spring_no
    WHERE m.metric IS NOT NULL AND m.same_key <= 1
)
SELECT r.t_id AS stored_t_id, s.spring_no, r.metric, r.measured_at,
    coalesce(a.amount, r.amount) AS amount, coalesce(a.verified, r.verified) AS verified
FROM readings r
LEFT JOIN accepted a USING (spring, metric, measured_at)
LEFT JOIN springs s ON s.t_id = r.spring
UNION ALL
SELECT NULL, spring_no, metric, measured_at, amount, verified
FROM accepted ANTI JOIN readings USING (spring, metric, measured_at)
