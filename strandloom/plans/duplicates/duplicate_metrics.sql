SELECT r.lib, count(*) AS records, count(*) FILTER (r.flag & 4 = 4) AS unmapped, count(standing) AS candidates,
    count(*) FILTER (standing > 1) AS duplicates, count(*) FILTER (standing = 2) AS duplicate_sets,
    coalesce(max(standing), 0) AS largest_set, duplicates / nullif(candidates, 0) AS duplicate_share
FROM alignments r
LEFT JOIN ranked_candidates USING (rec_id)
GROUP BY r.lib
