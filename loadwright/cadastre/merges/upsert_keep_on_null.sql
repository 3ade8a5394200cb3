WITH history AS (
    SELECT spring_no, NULL AS patch_no, t_basket, spring_name, flow_lpm, in_use, note FROM springs
    UNION ALL
    SELECT spring_no, patch_no, t_basket, spring_name, flow_lpm, in_use, note FROM spring_patches
)
SELECT spring_no,
    last(t_basket ORDER BY patch_no NULLS FIRST) FILTER (t_basket IS NOT NULL) AS t_basket,
    last(spring_name ORDER BY patch_no NULLS FIRST) FILTER (spring_name IS NOT NULL) AS spring_name,
    last(flow_lpm ORDER BY patch_no NULLS FIRST) FILTER (flow_lpm IS NOT NULL) AS flow_lpm,
    last(in_use ORDER BY patch_no NULLS FIRST) FILTER (in_use IS NOT NULL) AS in_use,
    last(note ORDER BY patch_no NULLS FIRST) FILTER (note IS NOT NULL) AS note
FROM history
WHERE spring_no IS NOT NULL
GROUP BY spring_no
