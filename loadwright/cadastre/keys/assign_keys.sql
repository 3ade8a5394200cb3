SELECT
    row_number() OVER (ORDER BY spring_no NULLS LAST, measured_at NULLS LAST, message_no) AS t_id,
    message_no, spring_no, metric, measured_at
FROM reading_feed
