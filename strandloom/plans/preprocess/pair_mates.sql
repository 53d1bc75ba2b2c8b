WITH fragments AS (
    SELECT read_name, min(rec_id) FILTER (flag & 64 > 0) AS first_rec_id,
        min(rec_id) FILTER (flag & 128 > 0) AS second_rec_id, count(*) - count(DISTINCT flag & 192) AS repeats
    FROM alignments
    WHERE flag & 2305 = 1 AND flag & 192 IN (64, 128)
    GROUP BY ALL
)
SELECT f.read_name, first_rec_id, second_rec_id,
    CASE WHEN a.rec_id IS NULL OR b.rec_id IS NULL THEN 'orphan' WHEN NOT (a.is_placed AND b.is_placed) THEN 'unplaced'
        WHEN a.contig != b.contig THEN 'split' ELSE 'same_contig' END AS status,
    if(status = 'same_contig', greatest(a.end_pos, b.end_pos) - least(a.pos, b.pos) + 1, NULL) AS insert_size, repeats
FROM fragments f
LEFT JOIN measured_records a ON a.rec_id = first_rec_id
LEFT JOIN measured_records b ON b.rec_id = second_rec_id
