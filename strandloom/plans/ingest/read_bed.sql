WITH split AS (
    SELECT line_no, string_split(line_text, chr(9)) AS f,
        try_cast(f[2] AS INT)::BIGINT AS bed_start, try_cast(f[3] AS INT)::BIGINT AS bed_end
    FROM region_bed
    WHERE regexp_matches(line_text, '^[^#\t][^\t]*\t[0-9]+\t[0-9]+(\t|$)')
)
SELECT line_no, f[1] AS contig, bed_start, bed_end, f[1] IN (SELECT d.contig FROM read_dictionary d) AS is_known,
    f[1] || ':' || (bed_start + 1) || '-' || bed_end AS interval_text
FROM split
WHERE bed_start IS NOT NULL AND bed_end IS NOT NULL
