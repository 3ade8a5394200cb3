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
), loads AS (
    SELECT m.origin, count(*) AS source_rows, count(*) - count(n.t_id) AS bad_rows,
        max(m.t_id) AS highest
    FROM reading_mirror m LEFT JOIN new_readings n USING (t_id)
    GROUP BY m.origin
)
SELECT origin, source_rows, bad_rows, bad_rows = 0 AS is_loaded,
    if(bad_rows = 0, source_rows, 0) AS rows_added,
    if(bad_rows = 0, highest, NULL) AS max_added_key
FROM loads
