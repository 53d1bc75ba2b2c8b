-- One row per aligned base of a usable record.
SELECT rec_id, contig, start_pos + unnest(range(size)) AS pos, read_pos + unnest(range(size)) AS read_pos
FROM cigar_operations
SEMI JOIN usable_records USING (rec_id)
WHERE aligned > 0
