-- One row per aligned base that can be compared with the genome, away from known sites.
SELECT r.pos % 2 = 1 AS held_out, read_group, unicode(qual[read_pos]) - 33 AS score,
    if(flag & 16 = 0, read_pos, length(seq) + 1 - read_pos)::INT AS cycle,
    upper(seq[read_pos]) != genome_letter AS is_mismatch
FROM usable_bases
JOIN genome_letters USING (contig, pos)
ANTI JOIN known_sites USING (contig, pos)
JOIN measured_records r USING (rec_id)
WHERE length(seq) = cigar_bases AND length(qual) = cigar_bases
    AND genome_letter IN ('A', 'C', 'G', 'T') AND upper(seq[read_pos]) IN ('A', 'C', 'G', 'T')
