WITH bounded AS (
    SELECT *, min(op_no) FILTER (kind NOT IN ('S', 'H')) OVER w AS first_inner,
        max(op_no) FILTER (kind NOT IN ('S', 'H')) OVER w AS last_inner
    FROM cigar_operations
    WINDOW w AS (PARTITION BY rec_id)
), totals AS (
    SELECT rec_id, sum(on_genome)::BIGINT AS total, sum(if(op_no < first_inner, size, 0))::BIGINT AS head,
        sum(if(op_no > last_inner, size, 0))::BIGINT AS tail
    FROM bounded
    GROUP BY ALL
)
SELECT rec_id, coalesce(length(seq), 0)::INT AS read_length, coalesce(total, 0) AS span, flag & 2304 = 0 AS is_primary,
    flag & 4 = 0 AND contig IS NOT NULL AND coalesce(pos, 0) >= 1 AND span >= 1 AS is_placed,
    if(is_placed, pos + span - 1, NULL) AS end_pos,
    if(is_placed, if(flag & 16 = 0, pos - head, end_pos + tail), NULL) AS five_prime
FROM job_records
LEFT JOIN totals USING (rec_id)
