WITH touched AS (
    SELECT contig, pos, sort_no, unnest(generate_series((pos - 1) // 16384, (end_pos - 1) // 16384)) AS window_no
    FROM coordinate_sort
    JOIN alignment_spans USING (rec_id)
    WHERE is_placed AND contig_idx IS NOT NULL
)
SELECT contig, window_no, count(*) AS records, count(*) FILTER ((pos - 1) // 16384 = window_no) AS starting_records,
    min(sort_no) AS first_sort_no, max(sort_no) AS last_sort_no
FROM touched
GROUP BY ALL
