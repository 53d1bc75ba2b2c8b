-- Every record of the region job, and whether BAM can encode it.
SELECT w.*,
    regexp_full_match(w.read_name, '[!-~]{1,254}') AND coalesce(w.pos >= 1, true) AND coalesce(r.mate_pos >= 1, true)
        AND w.contig IS NOT DISTINCT FROM d.contig AND r.mate_contig IS NOT DISTINCT FROM m.contig
        AND coalesce(regexp_full_match(w.cigar, '([0-9]{1,9}[MIDNSHP=X])+'), true)
        AND coalesce(regexp_full_match(r.seq, '[=ACMGRSVTWYHKDBN]+'), true)
        AND coalesce(length(w.qual) = coalesce(length(r.seq), -1) AND regexp_full_match(w.qual, '[!-~]*'), true) AS fits
FROM aligned_to_region_files w
JOIN alignments r USING (rec_id)
LEFT JOIN read_dictionary d ON d.contig = w.contig
LEFT JOIN read_dictionary m ON m.contig = r.mate_contig
