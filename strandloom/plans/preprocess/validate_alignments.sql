SELECT * FROM (
    SELECT rec_id, unnest([
        if(flag & 4 = 0 AND NOT is_placed, 'unplaced', NULL),
        if(r.contig IS DISTINCT FROM d.contig OR mate_contig IS DISTINCT FROM m.contig, 'unknown_contig', NULL),
        if(end_pos > d.contig_length, 'past_end', NULL),
        if(is_placed AND cigar_bases != length(seq), 'cigar_length', NULL),
        if(flag & 4 = 4 AND mapq != 0, 'unmapped_mapq', NULL),
        if(length(qual) != coalesce(length(seq), -1) OR regexp_matches(qual, '[^!-~]'), 'bad_quality', NULL)
    ]) AS problem
    FROM measured_records r
    LEFT JOIN read_dictionary d ON d.contig = r.contig
    LEFT JOIN read_dictionary m ON m.contig = r.mate_contig
)
WHERE problem IS NOT NULL
