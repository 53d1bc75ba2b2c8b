SELECT rec_id, r.score, coalesce(standing > 1, false) AS is_duplicate,
    (r.flag - (r.flag & 1024) + if(is_duplicate, 1024, 0))::INT AS flag
FROM measured_records r
LEFT JOIN ranked_candidates USING (rec_id)
