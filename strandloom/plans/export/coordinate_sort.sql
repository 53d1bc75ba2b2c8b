SELECT rec_id,
    row_number() OVER (ORDER BY contig_idx NULLS LAST, contig NULLS LAST, pos NULLS FIRST, rec_id) AS sort_no,
    contig_idx, contig, pos
FROM alignments
LEFT JOIN read_dictionary USING (contig)
