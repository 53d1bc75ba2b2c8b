WITH marked AS (
    SELECT region_id, r.contig, r.pos, end_pos, rec_id, coalesce(r.pos > 51 + max(end_pos) OVER (
        PARTITION BY region_id, r.contig ORDER BY r.pos, rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM assign_regions
    JOIN measured_records r USING (rec_id)
    WHERE is_placed
), merged AS (
    SELECT region_id, contig, min(pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS records
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY region_id, contig ORDER BY pos, rec_id) AS range_no FROM marked)
    GROUP BY region_id, contig, range_no
)
SELECT merged.*, contig || ':' || start_pos || '-' || end_pos AS interval_text,
    count(*) OVER (PARTITION BY region_id) || 'regions_' || first_value(contig || '-' || start_pos) OVER (
        PARTITION BY region_id ORDER BY contig_idx NULLS LAST, contig, start_pos
    ) AS list_name
FROM merged
LEFT JOIN read_dictionary USING (contig)
