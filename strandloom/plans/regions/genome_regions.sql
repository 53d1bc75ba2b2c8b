SELECT contig, start_pos, end_pos, region_id FROM planned_regions
