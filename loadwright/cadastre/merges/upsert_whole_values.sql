SELECT t_id,
    coalesce(m.geom, s.geom) AS geom,
    coalesce(m.uses, s.uses) AS uses,
    coalesce(m.keeper, s.keeper) AS keeper
FROM springs s
FULL JOIN (FROM spring_mirror QUALIFY count(t_id) OVER (PARTITION BY t_id) = 1) m USING (t_id)
