SELECT target_id, file_name, line_no, contig, greatest(t.start_pos, e.start_pos - 1) AS bed_start,
    least(t.end_pos, e.end_pos) AS bed_end, gene_id
FROM valid_targets t
JOIN read_features e USING (contig)
WHERE feature_type = 'exon' AND bed_start < bed_end
