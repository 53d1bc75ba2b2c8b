WITH judged AS (
    SELECT rec_id, t.pos IS NOT NULL AS is_on
    FROM usable_bases b
    LEFT JOIN (SELECT DISTINCT contig, pos FROM target_positions) t ON t.contig = b.contig AND t.pos = b.pos
)
SELECT lib, count(DISTINCT rec_id) AS records, count(DISTINCT rec_id) FILTER (is_on) AS on_target_records,
    count(is_on) AS aligned_bases, count(*) FILTER (is_on) AS on_target_bases,
    on_target_bases / nullif(aligned_bases, 0) AS on_target_share
FROM usable_records
LEFT JOIN judged USING (rec_id)
GROUP BY lib
