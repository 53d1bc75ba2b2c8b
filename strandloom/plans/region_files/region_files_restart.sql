SELECT region_id, count(*) AS records, count(*) FILTER (flag & 1024 > 0) AS duplicates,
    arg_min(rec_id, sort_no) AS first_rec_id, arg_max(rec_id, sort_no) AS last_rec_id,
    (ntile(2) OVER (ORDER BY region_id))::INT AS published_in_run
FROM aligned_to_region_files
GROUP BY region_id
