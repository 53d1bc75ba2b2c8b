SELECT region_id, target_id, greatest(r.start_pos - 1, t.start_pos) AS bed_start, contig,
    least(r.end_pos - 1, t.end_pos) AS bed_end
FROM covered_ranges r
JOIN valid_targets t USING (contig)
WHERE bed_start < bed_end
