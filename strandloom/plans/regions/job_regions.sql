-- The regions that a job routes to.
SELECT * FROM genome_regions
