SELECT row_number() OVER (ORDER BY sort_key, file_name, line_no) AS sort_no, sort_key, contig, pos, line_text
FROM read_vcf
JOIN vcf_lines USING (file_name, line_no)
WHERE sort_key IS NOT NULL
