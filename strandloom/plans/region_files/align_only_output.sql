-- using job_records = sam_job_records
SELECT region_id, file_name, line_no, coalesce(contig_idx, -1) AS contig_idx, r.pos, read_name, flag, cigar, qual
FROM assign_regions
JOIN job_records r USING (rec_id)
LEFT JOIN read_dictionary d ON d.contig = r.contig
