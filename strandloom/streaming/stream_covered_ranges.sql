WITH marked AS (
    SELECT contig, pos, end_pos, rec_id, coalesce(pos > 51 + max(end_pos) OVER (
        PARTITION BY contig ORDER BY pos, rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM measured_records
    WHERE is_placed
)
SELECT contig, min(pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS records
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY contig ORDER BY pos, rec_id) AS range_no FROM marked)
GROUP BY contig, range_no
