SELECT sort_no, list_aggregate(list_concat(
    [coalesce(nullif(field, ''), '*') FOR field IN [
        read_name, flag::VARCHAR, a.contig, coalesce(a.pos, 0)::VARCHAR, mapq::VARCHAR, cigar,
        if(nullif(mate_contig, '') = a.contig, '=', mate_contig), coalesce(mate_pos, 0)::VARCHAR, tlen::VARCHAR, seq,
        qual
    ]],
    tags,
    ['RG:Z:' || read_group]
), 'string_agg', chr(9)) AS line_text
FROM alignments a
JOIN coordinate_sort USING (rec_id)
