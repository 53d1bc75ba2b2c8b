-- The depth of every covered position.
SELECT contig, pos, count(*) AS depth FROM usable_bases GROUP BY ALL
