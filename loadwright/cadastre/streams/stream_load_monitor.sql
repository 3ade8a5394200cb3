SELECT sent_at::DATE AS sent_on, m.origin, count(*) AS row_count,
    count(*) FILTER (spring_no IS NULL OR metric IS NULL) AS null_required_rows,
    count(spring_no) - count(s.t_id) AS unknown_spring_rows,
    max(message_no) AS max_message_no
FROM reading_feed m LEFT JOIN springs s USING (spring_no)
GROUP BY ALL
