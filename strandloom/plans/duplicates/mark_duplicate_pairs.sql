WITH pairs AS (
    SELECT p.read_name, a.lib, a.score + b.score AS score,
        list_sort([(a.contig, a.five_prime, a.flag & 16), (b.contig, b.five_prime, b.flag & 16)]) AS ends
    FROM pair_mates p
    JOIN measured_records a ON a.rec_id = first_rec_id
    JOIN measured_records b ON b.rec_id = second_rec_id
    WHERE status IN ('same_contig', 'split')
)
SELECT read_name, lib, score, first_value(read_name) OVER (w ORDER BY score DESC, read_name) AS kept_name,
    count(*) OVER w AS set_size, read_name != kept_name AS is_duplicate
FROM pairs
WINDOW w AS (PARTITION BY lib, ends)
