SELECT contig, pos, sort_key, ref_allele, alt_allele, qual, file_name, line_no, count(*) OVER w AS calls
FROM read_vcf
WHERE sort_key IS NOT NULL
WINDOW w AS (PARTITION BY contig, pos)
QUALIFY row_number() OVER (w ORDER BY qual DESC NULLS LAST, file_name, line_no) = 1
