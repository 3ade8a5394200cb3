SELECT spring_no, t_basket, spring_name, flow_lpm, in_use, origin, note FROM spring_patches
