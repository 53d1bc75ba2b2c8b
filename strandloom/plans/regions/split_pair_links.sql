WITH sides AS (
    SELECT p.read_name, r.contig, contig_idx, region_id, pos, mapq
    FROM (SELECT read_name, unnest([first_rec_id, second_rec_id]) AS rec_id FROM pair_mates WHERE status = 'split') p
    JOIN alignments r USING (rec_id)
    JOIN read_dictionary USING (contig)
    JOIN genome_regions g ON g.contig = r.contig AND pos BETWEEN start_pos AND end_pos
)
SELECT a.contig AS contig_a, a.region_id AS region_a, b.contig AS contig_b, b.region_id AS region_b, count(*) AS pairs,
    count(*) FILTER (a.mapq >= 10 AND b.mapq >= 10) AS confident_pairs,
    min(a.pos) AS min_pos_a, max(a.pos) AS max_pos_a, min(b.pos) AS min_pos_b, max(b.pos) AS max_pos_b
FROM sides a
JOIN sides b ON a.read_name = b.read_name AND a.contig_idx < b.contig_idx
GROUP BY ALL
