-- Every routed record with its place in its region.
SELECT region_id, is_home, r.*, row_number() OVER (
    PARTITION BY region_id ORDER BY r.contig IS NOT NULL, contig_idx NULLS LAST, r.contig, r.pos NULLS FIRST, rec_id
) AS place
FROM assign_regions
JOIN job_records r USING (rec_id)
LEFT JOIN read_dictionary d ON d.contig = r.contig
