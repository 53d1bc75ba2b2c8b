WITH assigned AS (
    SELECT region_id, max(r.gene_id) AS gene_id
    FROM record_genes r
    JOIN assign_regions USING (rec_id)
    GROUP BY region_id, read_name
    HAVING count(DISTINCT r.gene_id) = 1
)
SELECT gene_id, coalesce(max(fragments), 0) AS max_count, count(region_id) AS regions,
    first(region_id ORDER BY fragments DESC, region_id) AS best_region_id
FROM (SELECT DISTINCT gene_id FROM gene_exons)
LEFT JOIN (SELECT *, count(*) AS fragments FROM assigned GROUP BY ALL) USING (gene_id)
GROUP BY ALL
