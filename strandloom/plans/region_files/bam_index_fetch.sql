WITH extents AS (
    SELECT *, pos - 1 + list_sum([n::BIGINT FOR n IN regexp_extract_all(cigar, '([0-9]+)[MDN=X]', 1)]) AS last_pos
    FROM encodable_region_records
    WHERE fits AND flag & 4 = 0
)
SELECT target_id, region_id, read_name, flag, e.contig, pos, regexp_replace(cigar, '0*([0-9]+)', '\1', 'g') AS cigar
FROM extents e
JOIN targets t ON t.contig = e.contig AND t.start_pos < last_pos AND pos <= t.end_pos
WHERE 0 <= t.start_pos AND t.start_pos < t.end_pos AND last_pos BETWEEN pos AND 536870912
