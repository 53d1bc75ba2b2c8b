SELECT contig, pos, ref_allele, alt_allele,
    EXISTS (
        SELECT 1 FROM merge_known_sites k
        WHERE k.contig = c.contig AND k.pos = c.pos AND k.ref_allele = upper(c.ref_allele)
            AND list_contains(string_split(upper(c.alt_allele), ','), k.alt_allele)
    ) AS is_known,
    EXISTS (SELECT 1 FROM target_positions t WHERE t.contig = c.contig AND t.pos = c.pos) AS on_target,
    (
        SELECT string_agg(DISTINCT gene_id, ',' ORDER BY gene_id) FROM read_features e
        WHERE feature_type = 'exon' AND e.contig = c.contig AND c.pos BETWEEN start_pos AND end_pos
    ) AS gene_ids
FROM combine_variants_best c
