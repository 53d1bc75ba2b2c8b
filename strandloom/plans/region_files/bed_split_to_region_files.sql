-- using job_records = same_contig_records
-- using job_regions = bed_regions
SELECT * FROM aligned_to_region_files
