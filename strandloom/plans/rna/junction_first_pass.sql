SELECT file_name, line_no, row_number() OVER (ORDER BY d.contig_idx NULLS FIRST, file_name, line_no) AS sort_no,
    coalesce(d.contig_idx, -1) AS contig_idx, line_text,
    (SELECT greatest(max(length(f.line_text)) - 1, 0)::INT FROM fastq_lines f WHERE f.line_no % 2 = 1) AS overhang
FROM junction_lines
LEFT JOIN read_dictionary d ON contig = split_part(line_text, chr(9), 1)
