WITH walked AS (
    SELECT *, least(sum(aligned) OVER (w ORDER BY op_no), sum(aligned) OVER (w ORDER BY op_no DESC))::BIGINT AS overhang
    FROM cigar_operations
    WINDOW w AS (PARTITION BY rec_id)
)
SELECT r.contig, start_pos, start_pos + size - 1 AS end_pos, count(*) AS records,
    count(DISTINCT read_name) AS fragments,
    count(*) FILTER (mapq >= 10) AS confident_records, max(overhang) AS max_overhang
FROM walked
JOIN measured_records r USING (rec_id)
WHERE kind = 'N' AND size >= 1 AND is_placed AND is_primary
GROUP BY ALL
