SELECT region_id, count(*) AS records, arg_min(rec_id, place) AS first_rec_id, arg_max(rec_id, place) AS last_rec_id,
    max(step) AS largest_step, count(*) FILTER (turns) AS strand_changes
FROM (
    SELECT *, if(contig = lag(contig) OVER w, pos - lag(pos) OVER w, NULL) AS step,
        flag & 16 != lag(flag & 16) OVER w AS turns
    FROM region_sorted_records
    WINDOW w AS (PARTITION BY region_id ORDER BY place)
)
GROUP BY ALL
