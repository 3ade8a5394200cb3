WITH converted AS (
    SELECT *,
        try_cast(round_even(altitude_m, 0) AS SMALLINT) AS altitude,
        try_cast(round(flow_lpm, 2) AS DECIMAL(6, 2)) AS flow,
        if(replace(substr(spring_name, 61), ' ', '') = '', left(spring_name, 60), NULL)
            AS short_name
    FROM spring_mirror
)
SELECT t_id, altitude AS altitude_m, flow AS flow_lpm, short_name AS spring_name,
    concat_ws(',',
        if(c.altitude_m IS NOT NULL AND altitude IS NULL, 'altitude_m', NULL),
        if(c.flow_lpm IS NOT NULL AND flow IS NULL, 'flow_lpm', NULL),
        if(c.spring_name IS NOT NULL AND short_name IS NULL, 'spring_name', NULL)
    ) AS misfits
FROM converted c
