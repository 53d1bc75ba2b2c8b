WITH split AS (
    SELECT line_no,
        [regexp_replace(x, '^[^:]*:', '') FOR x IN regexp_split_to_array(line_text, '[ \t]') IF x != ''] AS f
    FROM dict_lines
    WHERE line_no > (SELECT min(line_no) FROM dict_lines)
), kept AS (
    SELECT * FROM split WHERE len(f) >= 3 QUALIFY row_number() OVER (PARTITION BY f[2] ORDER BY line_no) = 1
)
SELECT (row_number() OVER (ORDER BY line_no) - 1)::INT AS contig_idx, f[2] AS contig,
    coalesce(if(regexp_full_match(f[3], '[0-9]+'), try_cast(f[3] AS INT), NULL), 0)::BIGINT AS contig_length
FROM kept
