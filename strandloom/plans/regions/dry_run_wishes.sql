-- The numbers of regions for the estimated and the given coverage.
SELECT *, floor(coverage * 25.2)::INT AS wanted
FROM (
    SELECT unnest(['estimated', 'given']) AS coverage_source, input_bytes,
        unnest([greatest(1, 50 * (input_bytes / 2 ** 30) / 86), 50]) AS coverage
    FROM (SELECT coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS input_bytes FROM fastq_lines)
)
