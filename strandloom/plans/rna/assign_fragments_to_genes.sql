SELECT read_name, count(DISTINCT r.gene_id) AS genes,
    CASE genes WHEN 0 THEN 'no_feature' WHEN 1 THEN 'assigned' ELSE 'ambiguous' END AS status,
    if(genes = 1, max(r.gene_id), NULL) AS gene_id
FROM record_genes r
GROUP BY read_name
