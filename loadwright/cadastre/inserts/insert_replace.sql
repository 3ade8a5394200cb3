WITH sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
)
SELECT t_id, spring, metric, measured_at, amount::DECIMAL(12, 3) AS amount, verified, origin,
    'n/a' AS note
FROM sent_readings
WHERE same_id = 1 AND same_key <= 1 AND metric IS NOT NULL AND spring IN (SELECT t_id FROM springs)
