-- using job_records = single_end_records
SELECT * FROM aligned_to_region_files
