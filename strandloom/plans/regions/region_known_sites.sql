SELECT region_id, file_name, contig, pos, site_name, ref_allele,
    coalesce(list_aggregate(alt_alleles, 'string_agg', ','), '.') AS alt_text
FROM known_sites
JOIN padded_ranges USING (contig)
WHERE bed_start < pos AND pos <= bed_end
