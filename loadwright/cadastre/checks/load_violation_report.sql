WITH sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
), judged AS (
    SELECT t_id, spring, metric, measured_at, amount, verified, origin,
        concat_ws(',',
            if(t_id IS NULL OR spring IS NULL OR metric IS NULL, 'null_required', NULL),
            if(same_id > 1, 'repeated_t_id', NULL),
            if(t_id IN (SELECT t_id FROM readings), 'stored_t_id', NULL),
            if(same_key > 1 AND spring IS NOT NULL AND metric IS NOT NULL, 'repeated_key', NULL),
            if(EXISTS (
                FROM readings r
                WHERE r.spring = m.spring AND r.metric = m.metric AND r.measured_at = m.measured_at
            ), 'stored_key', NULL),
            if(spring IS NOT NULL AND spring NOT IN (SELECT t_id FROM springs),
                'unknown_spring', NULL)
        ) AS reasons
    FROM sent_readings m
)
SELECT * FROM judged WHERE reasons <> ''
