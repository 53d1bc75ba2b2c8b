WITH split AS (
    SELECT file_name, split_part(line_text, chr(9), 1) AS contig,
        [if(regexp_full_match(x, '[0-9]+'), try_cast(x AS INT)::BIGINT, NULL)
            FOR x IN string_split(line_text, chr(9))] AS n
    FROM junction_lines
), summed AS (
    SELECT contig, n[2] AS start_pos, n[3] AS end_pos, count(DISTINCT file_name) AS files,
        sum(n[7])::BIGINT AS unique_reads, sum(n[8])::BIGINT AS multi_reads, max(n[9]) AS max_overhang
    FROM split
    WHERE contig != '' AND n[2] <= n[3] AND n[7] + n[8] + n[9] IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM read_features e
    WHERE e.contig = j.contig AND feature_type = 'exon' AND transcript_id IS NOT NULL
    GROUP BY transcript_id
    HAVING bool_or(e.end_pos = j.start_pos - 1) AND bool_or(e.start_pos = j.end_pos + 1)
        AND NOT bool_or(e.start_pos <= j.end_pos AND j.start_pos <= e.end_pos)
) AS is_annotated
FROM summed j
