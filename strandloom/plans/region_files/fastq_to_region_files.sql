-- using job_records = fastq_job_records
SELECT region_id, file_name, read_no, sort_no, w.read_name, w.flag, w.contig, w.pos, w.cigar, seq, w.qual, w.read_group
FROM aligned_to_region_files w
JOIN job_records USING (rec_id)
