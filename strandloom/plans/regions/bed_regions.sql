WITH folded AS (
    SELECT *, translate(contig, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name FROM read_bed
), runs AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - row_number() OVER (PARTITION BY name ORDER BY line_no) AS run
    FROM folded
), shaped AS (
    SELECT *, coalesce(lag(bed_end) OVER w + 1 - 100000, 0) AS start_pos, lead(line_no) OVER w IS NULL AS is_last
    FROM runs
    WINDOW w AS (PARTITION BY name, run ORDER BY line_no)
)
SELECT (row_number() OVER (ORDER BY line_no) - 1)::INT AS region_id, line_no, contig, start_pos,
    if(is_last, contig_length, bed_end + 1) AS end_pos
FROM shaped
JOIN read_dictionary USING (contig)
