SELECT t_id, t_ili_tid AS kept_tid, t_ili_tid IS NULL AS is_generated FROM springs
