WITH split AS (
    SELECT file_name, line_no, string_split(line_text, chr(9)) AS f,
        try_cast(f[4] AS INT)::BIGINT AS start_pos, try_cast(f[5] AS INT)::BIGINT AS end_pos
    FROM gtf_lines
    WHERE NOT starts_with(line_text, '#')
), described AS (
    SELECT *, [regexp_extract(trim(x, ' '), '^(\w+) +"([^"]+)"$', ['k', 'v']) FOR x IN string_split(f[9], ';')] AS pairs
    FROM split
    WHERE len(f) >= 9 AND f[1] != '' AND regexp_full_match(f[4] || f[5], '[0-9]+') AND start_pos BETWEEN 1 AND end_pos
)
SELECT file_name, line_no, f[1] AS contig, f[3] AS feature_type, start_pos, end_pos, f[7] AS strand,
    ([p.v FOR p IN pairs IF p.k = 'gene_id'])[1] AS gene_id,
    ([p.v FOR p IN pairs IF p.k = 'transcript_id'])[1] AS transcript_id,
    ([p.v FOR p IN pairs IF p.k = 'gene_name'])[1] AS gene_name
FROM described
