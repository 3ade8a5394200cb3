WITH RECURSIVE waves AS (
    SELECT t_id, 0 AS wave, t_id AS root_key FROM springs
    WHERE feeds IS NULL OR feeds = t_id OR feeds NOT IN (SELECT t_id FROM springs)
    UNION ALL
    SELECT s.t_id, w.wave + 1, w.root_key
    FROM waves w JOIN springs s ON s.feeds = w.t_id AND s.feeds <> s.t_id
)
SELECT t_id, wave, root_key FROM springs LEFT JOIN waves USING (t_id)
