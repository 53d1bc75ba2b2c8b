WITH kept AS (
    SELECT *, coalesce(length(seq), 0) AS n, coalesce(pos, 0) AS own,
        if(follows_mate, coalesce(mate_pos, 0), NULL) AS other
    FROM job_records
    WHERE flag & 4 = 0
), points AS (
    SELECT rec_id, contig, pos, unnest([1, 2, 3, 4]) AS point_no,
        unnest([contig, contig, mate_contig, mate_contig]) AS point_contig,
        unnest([own, own + n, other, other + n]) AS point
    FROM kept
), hits AS (
    SELECT rec_id, p.contig, pos, point_no, point, min(region_id) AS hit
    FROM points p
    JOIN job_regions r ON r.contig = point_contig AND end_pos >= point
    GROUP BY ALL
    HAVING arg_min(start_pos, region_id) <= point
)
SELECT hit AS region_id, rec_id, contig, pos, min(point_no) = min(min(point_no)) OVER (PARTITION BY rec_id) AS is_home
FROM hits
GROUP BY hit, rec_id, contig, pos
