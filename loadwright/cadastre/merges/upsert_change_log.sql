WITH patched AS (
    SELECT patch_no, spring_no, p, s
    FROM (SELECT DISTINCT * FROM spring_patches) p LEFT JOIN springs s USING (spring_no)
    WHERE spring_no IS NOT NULL
), cells AS (
    SELECT patch_no, spring_no, 'spring_name' AS column_name, p.spring_name AS new_value,
        s.spring_name AS stored_value
    FROM patched
    UNION ALL
    SELECT patch_no, spring_no, 'flow_lpm', p.flow_lpm::TEXT, s.flow_lpm::TEXT FROM patched
    UNION ALL
    SELECT patch_no, spring_no, 'in_use', p.in_use::TEXT, s.in_use::TEXT FROM patched
)
SELECT patch_no, column_name, spring_no,
    coalesce(lag(new_value) OVER in_order, stored_value) AS old_value, new_value
FROM cells
WHERE new_value IS NOT NULL
WINDOW in_order AS (PARTITION BY spring_no, column_name ORDER BY patch_no)
QUALIFY old_value IS DISTINCT FROM new_value
