WITH RECURSIVE touches AS (
    SELECT DISTINCT read_name, gene_id FROM record_genes WHERE gene_id IS NOT NULL
), weights AS (
    SELECT DISTINCT gene_id, 1::DOUBLE AS weight, 0 AS step FROM touches
    UNION ALL
    SELECT gene_id, sum(part), step + 1
    FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY read_name) AS part
        FROM touches JOIN weights USING (gene_id))
    WHERE step < 20
    GROUP BY gene_id, step
)
SELECT t.gene_id, count(*) FILTER (genes = 1) AS unique_fragments, count(*) FILTER (genes > 1) AS shared_fragments,
    weight AS estimated_fragments
FROM touches t
JOIN assign_fragments_to_genes USING (read_name)
JOIN weights w ON w.gene_id = t.gene_id AND step = 20
GROUP BY ALL
