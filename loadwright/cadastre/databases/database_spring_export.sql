SELECT * EXCLUDE (altitude_m, uses, keeper) FROM springs
