WITH sound AS (
    SELECT * FROM reading_fixes
    QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1 AND spring IS NOT NULL AND metric IS NOT NULL
), states AS (
    SELECT false AS is_after, r.measured_at, NULL AS verified, NULL AS amount,
        f.t_id IS NOT NULL AS is_fixed
    FROM readings r LEFT JOIN sound f USING (t_id)
    UNION ALL
    SELECT true, coalesce(f.measured_at, r.measured_at), coalesce(f.verified, r.verified),
        coalesce(f.amount, r.amount), f.t_id IS NOT NULL
    FROM readings r FULL JOIN sound f USING (t_id)
)
SELECT date_trunc('month', measured_at)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    count(*) FILTER (verified) AS verified_rows,
    coalesce(sum(amount), 0)::DECIMAL(22, 3) AS amount_sum, bool_or(is_fixed) AS is_touched
FROM states GROUP BY month_start
