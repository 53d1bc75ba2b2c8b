-- The aligned FASTQ reads as records of one read group, numbered in file and read order.
SELECT a.*, row_number() OVER (ORDER BY a.file_name, a.read_no) AS rec_id, 60 AS mapq, length(f.seq) || 'M' AS cigar,
    m.contig AS mate_contig, m.pos AS mate_pos,
    if(a.flag & 16 = 0, upper(f.seq), reverse(translate(upper(f.seq), 'ACGT', 'TGCA'))) AS seq,
    if(a.flag & 16 = 0, f.qual, reverse(f.qual)) AS qual, 'GROUP1' AS read_group, 'LIB1' AS lib, true AS follows_mate
FROM align_reads_ungapped a
JOIN read_fastq f USING (file_name, read_no)
JOIN align_reads_ungapped m ON m.file_name = a.file_name AND m.read_no = xor(a.read_no, 1)
