-- The regions of even length for each wanted number.
WITH RECURSIVE sized AS (
    SELECT *, greatest(sum(contig_length) OVER (PARTITION BY wanted) // wanted, 1)::BIGINT AS goal
    FROM read_dictionary, (SELECT DISTINCT wanted FROM region_wishes)
), short_contigs AS (
    SELECT *, row_number() OVER (PARTITION BY wanted ORDER BY contig_idx) AS place FROM sized WHERE contig_length < goal
), packing AS (
    SELECT DISTINCT wanted, 0::BIGINT AS place, 0 AS next_id, 0::BIGINT AS size FROM sized
    UNION ALL
    SELECT s.wanted, s.place, next_id + (size + contig_length > goal / 5)::INT,
        if(size + contig_length > goal / 5, 0, size + contig_length)
    FROM packing p
    JOIN short_contigs s ON s.wanted = p.wanted AND s.place = p.place + 1
), pieces AS (
    SELECT *, unnest(range(k)) AS i
    FROM (SELECT *, ceil(contig_length / goal)::BIGINT AS k, contig_length // k + 1 AS w
        FROM sized WHERE contig_length >= goal)
)
SELECT s.wanted, contig, 0::BIGINT AS start_pos, contig_length + 1 AS end_pos, next_id AS region_id
FROM short_contigs s
JOIN packing p ON s.wanted = p.wanted AND s.place = p.place + 1
UNION ALL
SELECT wanted, contig, i * (w + 1), i * (w + 1) + w,
    (first_id + row_number() OVER (PARTITION BY wanted ORDER BY contig_idx, i) - 1)::INT
FROM pieces
JOIN (SELECT wanted, arg_max(next_id + (size > 0)::INT, place) AS first_id FROM packing GROUP BY ALL) USING (wanted)
