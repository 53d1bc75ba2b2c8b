-- The targets that hold at least one base.
SELECT * FROM targets WHERE contig IS NOT NULL AND 0 <= start_pos AND start_pos < end_pos
