SELECT target_id, a.contig, pos, ref_allele, alt_allele, site_name, max_freq,
    least(last_pos, end_pos) - greatest(pos - 1, start_pos) AS shared_bases
FROM (SELECT *, pos + greatest(length(ref_allele), 1) - 1 AS last_pos FROM merge_known_sites) a
JOIN targets t ON a.contig = t.contig AND pos <= end_pos AND last_pos > start_pos
WHERE 0 <= start_pos AND start_pos < end_pos
