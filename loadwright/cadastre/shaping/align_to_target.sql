SELECT t_id, t_basket, t_ili_tid, spring_no, spring_name, kind, feeds,
    round(flow_lpm, 2)::DECIMAL(9, 2) AS flow_lpm, altitude_m, NULL::BOOLEAN AS in_use,
    surveyed_on::DATE AS surveyed_on, geom, uses, keeper, origin, 'open' AS review, note
FROM spring_mirror
