SELECT * EXCLUDE (sort_key) FROM combine_variants_best
