SELECT region_id, count(*) FILTER (fits) AS records, count(*) FILTER (NOT fits) AS left_out
FROM encodable_region_records
GROUP BY ALL
