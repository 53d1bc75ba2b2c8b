SELECT lib, contig, five_prime, flag & 16 > 0 AS is_reverse, mate_contig, mate_pos, set_size,
    rec_id AS best_rec_id, score AS best_score
FROM ranked_candidates
WHERE standing = 1
