-- using region_wishes = dry_run_wishes
SELECT coverage_source, input_bytes, coverage, wanted AS wanted_regions, genome_length,
    greatest(genome_length // wanted, 1) AS region_length,
    (SELECT count(DISTINCT region_id)::INT FROM planned_regions p WHERE p.wanted = w.wanted) AS actual_regions
FROM dry_run_wishes w, (SELECT coalesce(sum(contig_length), 0)::BIGINT AS genome_length FROM read_dictionary)
