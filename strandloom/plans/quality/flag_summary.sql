SELECT read_group, count(*) AS records, count(*) FILTER (flag & 256 > 0) AS secondary,
    count(*) FILTER (flag & 2048 > 0) AS supplementary, count(*) FILTER (flag & 2304 = 0) AS primaries,
    count(*) FILTER (flag & 2308 = 0) AS mapped, count(*) FILTER (flag & (2304 + 512) = 512) AS failed_checks,
    count(*) FILTER (flag & (2304 + 1024) = 1024) AS flagged_duplicates,
    count(*) FILTER (flag & (2308 + 3) = 3) AS proper_pairs, count(*) FILTER (flag & (2308 + 9) = 9) AS mate_unmapped,
    count(*) FILTER (flag & 2308 = 0 AND mapq < 10) AS low_mapq, mapped / nullif(primaries, 0) AS mapped_share
FROM alignments
GROUP BY read_group
