-- One row per stored position of the genome.
SELECT contig, start_pos + unnest(range(length(bases))) AS pos, upper(unnest(string_split(bases, ''))) AS genome_letter
FROM ref_blocks
WHERE bases != ''
