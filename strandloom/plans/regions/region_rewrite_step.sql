WITH bases AS (
    SELECT rec_id, unnest(range(start_pos, start_pos + size)) AS base_pos, base_pos - start_pos + read_pos AS cycle
    FROM cigar_operations
    JOIN measured_records USING (rec_id)
    WHERE aligned > 0 AND is_placed AND is_primary AND flag & 193 IN (65, 129) AND length(qual) = cigar_bases
), met AS (
    SELECT region_id, rec_id, cycle, bit_or(flag & 192) OVER (
        PARTITION BY region_id, read_name, contig, base_pos ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) & ~flag != 0 AS is_masked
    FROM bases
    JOIN region_sorted_records USING (rec_id)
), masks AS (
    SELECT region_id, rec_id, list(cycle) AS cycles FROM met WHERE is_masked GROUP BY ALL
)
SELECT region_id, rec_id, place AS sort_no,
    if(cycles IS NULL, qual, array_to_string([if(i + 1 IN cycles, '!', qual[i + 1]) FOR i IN range(length(qual))], ''))
        AS qual,
    coalesce(len(cycles), 0)::INT AS masked_bases
FROM region_sorted_records
LEFT JOIN masks USING (region_id, rec_id)
