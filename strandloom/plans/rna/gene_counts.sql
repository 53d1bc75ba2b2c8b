WITH lengths AS (
    SELECT gene_id, count(*) AS exon_bases
    FROM (SELECT DISTINCT gene_id, contig, unnest(generate_series(start_pos, end_pos)) FROM gene_exons)
    GROUP BY ALL
), counts AS (
    SELECT gene_id, exon_bases, count(read_name) AS fragments
    FROM lengths
    LEFT JOIN assign_fragments_to_genes USING (gene_id)
    GROUP BY ALL
)
SELECT *, fragments / exon_bases / nullif(sum(fragments / exon_bases) OVER (), 0) * 1000000 AS per_million FROM counts
