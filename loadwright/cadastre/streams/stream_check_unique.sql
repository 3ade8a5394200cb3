SELECT spring_no, metric, measured_at, count(DISTINCT message_no) AS message_count,
    min(message_no) AS first_message_no, max(message_no) AS last_message_no
FROM reading_feed
WHERE spring_no IS NOT NULL AND metric IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL HAVING message_count > 1
