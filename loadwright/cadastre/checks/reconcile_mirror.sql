WITH model AS (
    SELECT DISTINCT ON (t_id) *, count(*) OVER (PARTITION BY t_id) AS holders
    FROM reading_mirror WHERE t_id IS NOT NULL
), compared AS (
    SELECT t_id,
        concat_ws(',',
            if(m.spring IS DISTINCT FROM r.spring, 'spring', NULL),
            if(m.metric IS DISTINCT FROM r.metric, 'metric', NULL),
            if(m.measured_at IS DISTINCT FROM r.measured_at, 'measured_at', NULL),
            if(m.amount IS DISTINCT FROM r.amount, 'amount', NULL),
            if(m.verified IS DISTINCT FROM r.verified, 'verified', NULL),
            if(m.origin IS DISTINCT FROM r.origin, 'origin', NULL)
        ) AS differences,
        CASE WHEN holders > 1 THEN 'repeated'
            WHEN r.t_id IS NULL THEN 'only_source'
            WHEN m.t_id IS NULL THEN 'only_target'
            WHEN differences <> '' THEN 'differs' END AS outcome
    FROM readings r FULL JOIN model m USING (t_id)
)
SELECT t_id, outcome, if(outcome = 'differs', differences, '') AS differing_columns
FROM compared WHERE outcome IS NOT NULL
