-- The numbers of regions to plan for.
SELECT 1260 AS wanted
