SELECT rec_id,
    CASE WHEN flag & 4 = 4 THEN 'unmapped' WHEN coalesce(contig, mate_contig) IS NOT NULL THEN 'kept'
        ELSE 'different_contig' END AS keep_split,
    CASE WHEN flag & 4 = 4 THEN 'unmapped' WHEN contig = mate_contig THEN 'kept'
        ELSE 'different_contig' END AS drop_split,
    if(flag & 4 = 4, 'unmapped', 'kept') AS single_end
FROM job_records
