-- BAM stores a CIGAR's lengths as numbers, so leading zeros don't come back.
SELECT read_name, flag, contig, pos, mapq, regexp_replace(cigar, '0*([0-9]+)', '\1', 'g') AS cigar,
    mate_contig, mate_pos, tlen, seq, qual, read_group
FROM alignments
ANTI JOIN validate_alignments USING (rec_id)
WHERE regexp_full_match(read_name, '[!-~]{1,254}') AND coalesce(pos >= 1, true) AND coalesce(mate_pos >= 1, true)
    AND coalesce(regexp_full_match(cigar, '([0-9]{1,9}[MIDNSHP=X])+'), true)
    AND coalesce(regexp_full_match(seq, '[=ACMGRSVTWYHKDBN]+'), true)
