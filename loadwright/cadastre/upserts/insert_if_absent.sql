WITH top AS (
    SELECT greatest(max(t_id), 0) AS t_id
    FROM (
        SELECT t_id FROM dataset_registry UNION ALL SELECT t_id FROM basket_registry
        UNION ALL SELECT t_id FROM spring_kinds UNION ALL SELECT t_id FROM springs
        UNION ALL SELECT t_id FROM readings
    )
), first_patches AS (
    SELECT * FROM spring_patches ANTI JOIN springs USING (spring_no)
    WHERE spring_no IS NOT NULL AND t_basket IN (SELECT t_id FROM basket_registry)
    QUALIFY row_number() OVER (PARTITION BY spring_no ORDER BY patch_no) = 1
)
SELECT spring_no, t_id, t_basket, spring_name, flow_lpm, in_use, origin, review, note,
    false AS is_new
FROM springs
UNION ALL
SELECT spring_no, (FROM top) + row_number() OVER (ORDER BY patch_no), t_basket, spring_name,
    flow_lpm, in_use, origin, 'open', note, true
FROM first_patches
