SELECT target_id, count(*) AS target_bases, count(depth) AS covered_bases, avg(coalesce(depth, 0)) AS mean_depth,
    min(coalesce(depth, 0)) AS min_depth, max(coalesce(depth, 0)) AS max_depth
FROM target_positions
LEFT JOIN position_depths USING (contig, pos)
GROUP BY ALL
