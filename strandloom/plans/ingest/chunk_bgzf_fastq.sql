WITH numbered AS (
    SELECT *, length(seq1 || seq2) AS bases,
        ((sum(bases) OVER (PARTITION BY file_name ORDER BY pair_no) - bases) // 50000)::BIGINT AS chunk_no
    FROM split_mates
)
SELECT file_name, chunk_no, row_number() OVER (PARTITION BY file_name, chunk_no ORDER BY pair_no) AS sort_no,
    read_name, seq1, qual1, seq2, qual2
FROM numbered
