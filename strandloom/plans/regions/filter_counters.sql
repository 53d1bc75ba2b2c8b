-- using job_records = sam_job_records
SELECT file_name, count(is_valid) AS lines_in, count(*) FILTER (NOT is_valid) AS malformed,
    count(*) FILTER (drop_split = 'kept') AS kept, count(*) FILTER (drop_split = 'unmapped') AS unmapped,
    count(*) FILTER (drop_split = 'different_contig') AS different_contig,
    coalesce(sum(hits) FILTER (drop_split = 'kept'), 0)::BIGINT AS region_rows,
    count(*) FILTER (drop_split = 'kept' AND hits IS NULL) AS unrouted
FROM sam_lines
LEFT JOIN read_sam USING (file_name, line_no)
LEFT JOIN job_records USING (file_name, line_no)
LEFT JOIN filter_alignments USING (rec_id)
LEFT JOIN (SELECT rec_id, count(*) AS hits FROM assign_regions GROUP BY ALL) USING (rec_id)
GROUP BY ALL
