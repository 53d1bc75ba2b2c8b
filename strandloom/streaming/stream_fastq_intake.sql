SELECT file_name, status, count(*) AS read_count, coalesce(sum(length(seq)), 0)::BIGINT AS bases
FROM read_fastq
GROUP BY ALL
