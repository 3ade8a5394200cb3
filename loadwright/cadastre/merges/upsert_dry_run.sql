WITH model AS (
    SELECT DISTINCT ON (spring_no) * REPLACE (round(flow_lpm, 2) AS flow_lpm),
        count(*) OVER (PARTITION BY spring_no) AS holders
    FROM spring_mirror WHERE spring_no IS NOT NULL
), compared AS (
    SELECT spring_no, holders, s.t_id IS NOT NULL AS is_stored,
        concat_ws(',',
            if(coalesce(m.t_basket <> s.t_basket, m.t_basket IS NOT NULL), 't_basket', NULL),
            if(coalesce(m.spring_name <> s.spring_name, m.spring_name IS NOT NULL),
                'spring_name', NULL),
            if(coalesce(m.kind <> s.kind, m.kind IS NOT NULL), 'kind', NULL),
            if(coalesce(m.flow_lpm <> s.flow_lpm, m.flow_lpm IS NOT NULL), 'flow_lpm', NULL),
            if(coalesce(m.note <> s.note, m.note IS NOT NULL), 'note', NULL)
        ) AS changes
    FROM springs s FULL JOIN model m USING (spring_no)
)
SELECT spring_no,
    CASE WHEN holders > 1 THEN 'conflict'
        WHEN NOT is_stored THEN 'insert'
        WHEN holders IS NULL THEN 'untouched'
        WHEN changes <> '' THEN 'update'
        ELSE 'unchanged' END AS outcome,
    if(outcome = 'update', changes, '') AS changed_columns
FROM compared
