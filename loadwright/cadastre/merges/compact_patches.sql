SELECT spring_no,
    last(t_basket ORDER BY patch_no) FILTER (t_basket IS NOT NULL) AS t_basket,
    last(spring_name ORDER BY patch_no) FILTER (spring_name IS NOT NULL) AS spring_name,
    last(flow_lpm ORDER BY patch_no) FILTER (flow_lpm IS NOT NULL) AS flow_lpm,
    last(in_use ORDER BY patch_no) FILTER (in_use IS NOT NULL) AS in_use,
    last(note ORDER BY patch_no) FILTER (note IS NOT NULL) AS note,
    first(origin ORDER BY patch_no) AS origin,
    count(DISTINCT patch_no) AS patch_count,
    max(patch_no) AS last_patch_no
FROM spring_patches
WHERE spring_no IS NOT NULL
GROUP BY spring_no
