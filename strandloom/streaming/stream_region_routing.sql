SELECT * FROM assign_regions
