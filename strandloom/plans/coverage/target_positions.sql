-- One row per target and 1-based position in it.
SELECT target_id, contig, unnest(generate_series(start_pos + 1, end_pos)) AS pos FROM valid_targets
