WITH counts AS (
    SELECT region_id, count(rec_id) AS records, count(*) FILTER (is_home) AS home_records
    FROM (SELECT DISTINCT region_id FROM genome_regions)
    LEFT JOIN assign_regions USING (region_id)
    GROUP BY ALL
)
SELECT *, records / (total_records / nullif(used_regions, 0)) AS load_factor
FROM counts, (SELECT count(*) AS total_records, count(DISTINCT region_id) AS used_regions FROM assign_regions)
