WITH split AS (
    SELECT file_name, line_no, string_split(line_text, chr(9)) AS f
    FROM sam_lines
    WHERE NOT starts_with(line_text, '@')
), sound AS (
    SELECT * FROM split
    WHERE len(f) >= 11 AND NOT list_contains(f[1:11], '')
        AND regexp_full_match(f[2] || f[4] || f[5] || f[8], '[0-9]+') AND regexp_full_match(f[9], '[+-]?[0-9]+')
        AND try_cast(f[2] AS INT) <= 65535 AND try_cast(f[5] AS INT) <= 255
        AND try_cast(f[4] AS INT) >= 0 AND try_cast(f[8] AS INT) >= 0 AND try_cast(f[9] AS INT) IS NOT NULL
        AND regexp_full_match(f[6], '\*|([0-9]{1,9}[MIDNSHP=X])+')
        AND (f[11] = '*' OR (f[10] != '*' AND length(f[10]) = length(f[11])))
)
SELECT file_name, line_no, v.f IS NOT NULL AS is_valid, v.f[1] AS read_name, v.f[2]::INT AS flag,
    nullif(v.f[3], '*') AS contig, nullif(v.f[4]::BIGINT, 0) AS pos, v.f[5]::INT AS mapq, nullif(v.f[6], '*') AS cigar,
    nullif(if(v.f[7] = '=', v.f[3], v.f[7]), '*') AS mate_contig, nullif(v.f[8]::BIGINT, 0) AS mate_pos,
    v.f[9]::BIGINT AS tlen, nullif(v.f[10], '*') AS seq, nullif(v.f[11], '*') AS qual,
    if(len(v.f) > 11, array_to_string(v.f[12:], chr(9)), NULL) AS tags
FROM split
LEFT JOIN sound v USING (file_name, line_no)
