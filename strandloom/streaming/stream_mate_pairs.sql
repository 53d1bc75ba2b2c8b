SELECT * EXCLUDE (repeats) FROM pair_mates WHERE status != 'orphan'
