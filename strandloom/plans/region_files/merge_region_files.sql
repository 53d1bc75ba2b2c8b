WITH kept AS (
    SELECT w.*, count(*) OVER (PARTITION BY rec_id) AS copies
    FROM aligned_to_region_files w
    JOIN assign_regions USING (region_id, rec_id)
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY is_home DESC, region_id) = 1
)
SELECT rec_id, row_number() OVER (ORDER BY s.sort_no) AS sort_no, region_id, copies::INT AS copies,
    flag, k.contig, k.pos, cigar, qual
FROM kept k
JOIN coordinate_sort s USING (rec_id)
