-- The count lines whose last field is a 32-bit integer.
SELECT f[1] AS gene_id, try_cast(f[-1] AS INT)::BIGINT AS gene_count
FROM (SELECT string_split(regexp_replace(line_text, '\t+$', ''), chr(9)) AS f FROM count_lines)
WHERE regexp_full_match(f[-1], '[+-]?[0-9]+') AND gene_count IS NOT NULL
