-- The valid SAM lines as records of one read group, numbered in file and line order.
SELECT * EXCLUDE (is_valid), row_number() OVER (ORDER BY file_name, line_no) AS rec_id,
    'run7' AS read_group, 'libS' AS lib, true AS follows_mate
FROM read_sam
WHERE is_valid
