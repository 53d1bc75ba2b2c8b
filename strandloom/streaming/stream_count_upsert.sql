SELECT gene_id, greatest(max(gene_count), 0) AS max_count, count(*) AS valid_lines FROM valid_counts GROUP BY ALL
