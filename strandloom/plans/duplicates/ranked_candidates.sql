-- The records that duplicate marking examines, with their standing in their set and its size.
SELECT *, row_number() OVER (w ORDER BY score DESC, read_name, rec_id) AS standing, count(*) OVER w AS set_size
FROM measured_records
WHERE is_placed AND is_primary
WINDOW w AS (PARTITION BY lib, contig, five_prime, flag & 16, mate_contig, mate_pos)
