WITH sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
), new_readings AS (
    SELECT * FROM sent_readings
    ANTI JOIN readings USING (spring, metric, measured_at)
    WHERE same_id = 1 AND same_key <= 1 AND metric IS NOT NULL
        AND t_id NOT IN (SELECT t_id FROM readings)
        AND spring IN (SELECT t_id FROM springs)
)
SELECT * FROM readings
UNION ALL
SELECT t_id, spring, metric, measured_at, amount, verified, origin, 'n/a' FROM new_readings
