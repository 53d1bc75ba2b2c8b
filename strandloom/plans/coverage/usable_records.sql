-- The records that count as evidence of depth.
SELECT * FROM measured_records WHERE is_placed AND is_primary AND mapq >= 10 AND flag & 1536 = 0
