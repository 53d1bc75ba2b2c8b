WITH split AS (
    SELECT file_name, line_no, string_split(line_text, chr(9)) AS f, f[1] AS contig,
        try_cast(f[2] AS INT)::BIGINT AS pos, try_cast(f[6] AS DOUBLE) AS qual
    FROM vcf_lines
    WHERE file_name LIKE '%.vcf' AND NOT starts_with(line_text, '#')
)
SELECT file_name, line_no, contig, pos, f[4] AS ref_allele, f[5] AS alt_allele, qual, f[7] AS filter_text, f[8] AS info,
    contig_idx * 4294967296 + pos - 1 AS sort_key
FROM split
LEFT JOIN read_dictionary USING (contig)
WHERE len(f) >= 8 AND contig != '' AND regexp_full_match(f[2], '[0-9]+') AND pos >= 1
    AND (f[6] = '.' OR (regexp_full_match(f[6], '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(qual)))
