SELECT date_trunc('hour', make_timestamp(epoch_us(written_at))) AS hour_start, read_group, count(*) AS records,
    count(*) FILTER (drop_split = 'kept') AS kept, count(*) FILTER (drop_split = 'unmapped') AS unmapped,
    count(*) FILTER (drop_split = 'different_contig') AS different_contig
FROM alignments
JOIN filter_alignments USING (rec_id)
GROUP BY ALL
