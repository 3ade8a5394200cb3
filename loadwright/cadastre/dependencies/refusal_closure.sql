WITH RECURSIVE held AS (
    SELECT t_id, count(*) AS holders, min(feeds) AS feeds
    FROM spring_mirror WHERE t_id IS NOT NULL GROUP BY t_id
), refused AS (
    SELECT t_id, 0 AS depth, t_id AS root_key, if(holders > 1, 'repeated', 'dangling') AS cause
    FROM held WHERE holders > 1 OR feeds NOT IN (SELECT t_id FROM held)
    UNION ALL
    SELECT h.t_id, r.depth + 1, r.root_key, r.cause
    FROM refused r JOIN held h ON h.feeds = r.t_id AND h.holders = 1
)
SELECT * FROM refused
