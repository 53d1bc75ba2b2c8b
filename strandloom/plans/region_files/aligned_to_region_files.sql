WITH prepared AS (
    SELECT r.* REPLACE (q.qual AS qual, c.mapq AS mapq, c.cigar AS cigar), is_placed AND is_primary AS is_candidate
    FROM region_sorted_records r
    JOIN repair_qualities q USING (region_id, rec_id)
    JOIN clean_alignments c USING (rec_id)
    JOIN alignment_spans USING (rec_id)
    WHERE NOT failed
), measured AS (
    SELECT *,
        coalesce(list_sum([unicode(c) - 33 FOR c IN regexp_extract_all(qual, '.') IF unicode(c) >= 48]), 0) AS score,
        if(flag & 16 = 0, regexp_extract(cigar, '^([0-9]+[SH])*'),
            regexp_replace(cigar, '[0-9]+[ISHP]', '', 'g') || regexp_extract(cigar, '([0-9]+[SH])*$')) AS outward,
        coalesce(list_sum([try_cast(n AS BIGINT) FOR n IN regexp_extract_all(outward, '[0-9]+')]), 0) AS distance
    FROM prepared
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region_id, is_candidate, lib, contig, flag & 16, mate_contig, mate_pos,
            if(flag & 16 = 0, pos - distance, pos + distance - 1)
        ORDER BY score DESC, read_name, rec_id
    ) AS standing
    FROM measured
)
SELECT region_id, rec_id, row_number() OVER (PARTITION BY region_id ORDER BY place) AS sort_no, read_name,
    (flag - (flag & 1024) + if(is_candidate AND standing > 1, 1024, 0))::INT AS flag,
    contig, pos, mapq, cigar, qual, read_group
FROM ranked
