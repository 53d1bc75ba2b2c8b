SELECT a.file_name, a.read_no // 2 AS pair_no, a.read_name,
    a.seq AS seq1, a.qual AS qual1, b.seq AS seq2, b.qual AS qual2
FROM read_fastq a
JOIN read_fastq b ON a.file_name = b.file_name AND b.read_no = a.read_no + 1 AND a.read_name = b.read_name
WHERE a.mate = 1
