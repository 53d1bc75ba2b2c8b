-- Every record with its extent, the read bases of its CIGAR, and its score for duplicate marking.
SELECT *, coalesce(list_sum([unicode(c) - 33 FOR c IN regexp_extract_all(qual, '.') IF unicode(c) >= 48]),
    0)::BIGINT AS score
FROM job_records
JOIN alignment_spans USING (rec_id)
LEFT JOIN (SELECT rec_id, sum(on_read)::BIGINT AS cigar_bases FROM cigar_operations GROUP BY ALL) USING (rec_id)
