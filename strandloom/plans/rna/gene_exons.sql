-- The exons that belong to a gene.
SELECT * FROM read_features WHERE feature_type = 'exon' AND gene_id IS NOT NULL
