WITH shown AS (
    SELECT b.contig, b.pos, if(read_pos IS NULL, 'deleted', upper(seq[read_pos])) AS letter
    FROM (
        SELECT * FROM usable_bases
        UNION ALL
        SELECT rec_id, contig, start_pos + unnest(range(size)), NULL FROM cigar_operations WHERE kind = 'D'
    ) b
    JOIN usable_records USING (rec_id)
    WHERE length(seq) = cigar_bases
)
SELECT contig, pos, count(*) FILTER (letter = 'A') AS a_count, count(*) FILTER (letter = 'C') AS c_count,
    count(*) FILTER (letter = 'G') AS g_count, count(*) FILTER (letter = 'T') AS t_count,
    count(*) FILTER (letter NOT IN ('A', 'C', 'G', 'T', 'deleted')) AS other_count,
    count(*) FILTER (letter = 'deleted') AS deletion_count
FROM (SELECT DISTINCT contig, pos FROM known_sites WHERE pos IS NOT NULL)
LEFT JOIN shown USING (contig, pos)
GROUP BY ALL
