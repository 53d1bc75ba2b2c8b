SELECT gene_id, greatest(max(gene_count), 0) AS max_count FROM valid_counts GROUP BY ALL
