-- The input of a job that drops pairs over two contigs.
SELECT *, true AS follows_mate FROM alignments WHERE contig = mate_contig
