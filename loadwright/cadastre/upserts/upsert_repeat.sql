WITH top AS (
    SELECT greatest(max(t_id), 0) AS t_id
    FROM (
        SELECT t_id FROM dataset_registry UNION ALL SELECT t_id FROM basket_registry
        UNION ALL SELECT t_id FROM spring_kinds UNION ALL SELECT t_id FROM springs
        UNION ALL SELECT t_id FROM readings
    )
), sent_readings AS (
    SELECT *,
        count(t_id) OVER (PARTITION BY t_id) AS same_id,
        count(measured_at) OVER (PARTITION BY spring, metric, measured_at) AS same_key
    FROM reading_mirror
), sound AS (
    SELECT * FROM sent_readings
    WHERE metric IS NOT NULL AND same_key <= 1 AND spring IN (SELECT t_id FROM springs)
), changed AS (
    SELECT count(*) FROM readings r JOIN sound m USING (spring, metric, measured_at)
    WHERE coalesce(m.amount, r.amount) IS DISTINCT FROM r.amount
        OR coalesce(m.verified, r.verified) IS DISTINCT FROM r.verified
        OR coalesce(m.origin, r.origin) IS DISTINCT FROM r.origin
), passes AS (
    SELECT 1 AS pass_no, count(*) AS rows_inserted, (FROM changed) AS rows_changed
    FROM sound ANTI JOIN readings USING (spring, metric, measured_at)
    UNION ALL
    SELECT 2, count(*), 0 FROM sound WHERE measured_at IS NULL
)
SELECT pass_no,
    (SELECT count(*) FROM reading_mirror) - (SELECT count(*) FROM sound) AS rows_refused,
    (SELECT count(*) FROM sound) - rows_inserted AS rows_matched,
    rows_inserted, rows_changed,
    ((SELECT count(*) FROM readings) + sum(rows_inserted) OVER so_far)::BIGINT AS rows_after,
    ((FROM top) + sum(rows_inserted) OVER so_far + 1)::BIGINT AS next_key
FROM passes
WINDOW so_far AS (ORDER BY pass_no)
