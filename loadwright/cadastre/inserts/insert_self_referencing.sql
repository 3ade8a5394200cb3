WITH RECURSIVE judged AS (
    SELECT t_id, spring_no, feeds,
        concat_ws(',',
            if(t_id IS NULL OR t_basket IS NULL OR spring_no IS NULL, 'null_required', NULL),
            if(count(t_id) OVER (PARTITION BY t_id) > 1, 'repeated_t_id', NULL),
            if(t_id IN (SELECT t_id FROM springs), 'stored_t_id', NULL),
            if(count(spring_no) OVER (PARTITION BY spring_no) > 1, 'repeated_spring_no', NULL),
            if(spring_no IN (SELECT spring_no FROM springs), 'stored_spring_no', NULL),
            if(t_basket IS NOT NULL AND t_basket NOT IN (SELECT t_id FROM basket_registry),
                'unknown_t_basket', NULL),
            if(kind IS NOT NULL AND kind NOT IN (SELECT t_id FROM spring_kinds),
                'unknown_kind', NULL)
        ) AS faults,
        feeds IS NOT NULL AND feeds NOT IN (SELECT t_id FROM springs) AS needs_new_spring
    FROM spring_mirror
), sound AS (
    FROM judged WHERE faults = ''
), lost AS (
    SELECT t_id FROM sound WHERE needs_new_spring AND feeds NOT IN (SELECT t_id FROM sound)
    UNION
    SELECT sound.t_id FROM sound JOIN lost ON lost.t_id = sound.feeds
), loaded AS (
    SELECT t_id FROM sound EXCEPT SELECT t_id FROM lost
)
SELECT t_id, spring_no, feeds,
    concat_ws(',',
        nullif(faults, ''),
        if(needs_new_spring AND feeds NOT IN (FROM loaded), 'unknown_feeds', NULL)
    ) AS reasons
FROM judged
