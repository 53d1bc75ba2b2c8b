SELECT contig, pos, translate(ref_allele, small, capital) AS ref_allele, translate(alt, small, capital) AS alt_allele,
    count(DISTINCT file_name) AS files, min(site_name) AS site_name,
    max(allele_freq) FILTER (NOT isnan(allele_freq)) AS max_freq
FROM (SELECT *, unnest(alt_alleles) AS alt, 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital
    FROM known_sites)
JOIN read_dictionary USING (contig)
WHERE pos >= 1 AND ref_allele IS NOT NULL AND alt IS NOT NULL
GROUP BY ALL
