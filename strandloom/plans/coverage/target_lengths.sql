SELECT contig, count(DISTINCT target_id) AS target_count, count(*) AS total_bases,
    count(DISTINCT pos) AS distinct_bases,
    distinct_bases / nullif(max(contig_length), 0) AS contig_share
FROM target_positions
LEFT JOIN read_dictionary USING (contig)
GROUP BY contig
