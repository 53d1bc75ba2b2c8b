SELECT read_name, mate, if(flag & 16 = 0, a.seq, reverse(translate(a.seq, 'ATCG', 'TAGC'))) AS seq,
    if(flag & 16 = 0, a.qual, reverse(a.qual)) AS qual
FROM (SELECT unnest([1, 2]) AS mate, unnest([first_rec_id, second_rec_id]) AS rec_id FROM pair_mates)
JOIN alignments a USING (rec_id)
WHERE a.seq != '' AND a.qual != ''
QUALIFY count(*) OVER (PARTITION BY read_name) = 2
