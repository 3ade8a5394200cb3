WITH numbers AS (
    SELECT spring_no, count(DISTINCT message_no) AS messages,
        CASE WHEN spring_no IN (SELECT spring_no FROM springs) THEN 'stored'
            WHEN spring_no IN (
                SELECT spring_no FROM spring_patches
                WHERE t_basket IN (SELECT t_id FROM basket_registry)
            ) THEN 'patch'
            ELSE 'unknown' END AS known_from
    FROM reading_feed WHERE spring_no IS NOT NULL GROUP BY spring_no
)
SELECT spring_no, known_from,
    if(known_from = 'unknown', 0, messages) AS released_messages,
    if(known_from = 'unknown', messages, 0) AS waiting_messages
FROM numbers
