WITH overhanging AS (
    SELECT o.*, contig_length - start_pos + 1 AS room, max(op_no) OVER w AS final_no,
        max(op_no) FILTER (aligned > 0 AND start_pos <= contig_length) OVER w AS cut_no
    FROM cigar_operations o
    JOIN alignment_spans USING (rec_id)
    JOIN read_dictionary USING (contig)
    WHERE end_pos > contig_length
    WINDOW w AS (PARTITION BY rec_id)
), cut AS (
    SELECT rec_id,
        string_agg(if(op_no < cut_no, token, least(size, room) || kind), '' ORDER BY op_no)
            FILTER (op_no <= cut_no) AS kept,
        sum(CASE WHEN op_no > cut_no THEN on_read WHEN op_no = cut_no THEN greatest(size - room, 0) END) AS soft,
        max(token) FILTER (op_no = final_no AND kind = 'H') AS hard
    FROM overhanging
    WHERE cut_no IS NOT NULL
    GROUP BY ALL
)
SELECT rec_id, if(flag & 4 = 4, 0, mapq) AS mapq,
    if(kept IS NULL, cigar, concat(kept, nullif(soft, 0) || 'S', hard)) AS cigar, kept IS NOT NULL AS clipped
FROM job_records
LEFT JOIN cut USING (rec_id)
