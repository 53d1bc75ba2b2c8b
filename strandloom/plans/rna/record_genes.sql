-- Each confidently placed record with every gene that it touches, or with null.
SELECT rec_id, read_name, gene_id
FROM measured_records
LEFT JOIN (
    SELECT DISTINCT rec_id, gene_id
    FROM cigar_operations o
    JOIN gene_exons e ON e.contig = o.contig AND e.start_pos < o.start_pos + size AND o.start_pos <= e.end_pos
    WHERE aligned > 0
) USING (rec_id)
WHERE is_placed AND is_primary AND mapq >= 10
