SELECT contig, min(pos) AS start_pos, max(pos) AS end_pos, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY contig, depth ORDER BY pos) AS run FROM position_depths)
GROUP BY contig, depth, run
