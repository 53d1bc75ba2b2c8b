WITH marked AS (
    SELECT *,
        coalesce(start_pos - 301 >= lag(end_pos) OVER w, true) AS opens
    FROM covered_ranges
    WINDOW w AS (PARTITION BY region_id, contig ORDER BY start_pos)
)
SELECT region_id, contig, greatest(1, min(start_pos) - 301) - 1 AS bed_start, max(end_pos) - 1 AS bed_end,
    count(*) AS ranges
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY region_id, contig ORDER BY start_pos) AS group_no FROM marked)
GROUP BY region_id, contig, group_no
