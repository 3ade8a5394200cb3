WITH numbers AS (
    SELECT 1 AS turn, 'spring_patches' AS source_name, patch_no AS source_no FROM spring_patches
    UNION SELECT 2, 'reading_feed', message_no FROM reading_feed
)
SELECT 4999999999 + row_number() OVER (ORDER BY turn, source_no) AS t_id, source_name, source_no
FROM numbers
