SELECT file_kind, file_name, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    count(*) FILTER (is_record) AS records, NOT bool_or(is_record) AS is_empty
FROM (
    SELECT 'fastq' AS file_kind, *, line_no % 4 = 0 AS is_record FROM fastq_lines
    UNION ALL
    SELECT 'sam', *, NOT starts_with(line_text, '@') FROM sam_lines
)
GROUP BY ALL
