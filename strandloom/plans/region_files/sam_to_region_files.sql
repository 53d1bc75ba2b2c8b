-- using job_records = sam_job_records
SELECT region_id, file_name, line_no, sort_no, w.read_name, w.flag, w.contig, w.pos, w.mapq, w.cigar, w.qual,
    array_to_string(
        list_append([t FOR t IN string_split(r.tags, chr(9)) IF t != '' AND NOT starts_with(t, 'RG:')], 'RG:Z:run7'),
        chr(9)
    ) AS tags
FROM aligned_to_region_files w
JOIN job_records r USING (rec_id)
