SELECT DISTINCT message_no, s.t_id AS spring, metric, measured_at, amount, verified, m.origin
FROM reading_feed m JOIN springs s USING (spring_no)
WHERE metric IS NOT NULL
