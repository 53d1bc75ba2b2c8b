"""Jobs that sort, index and convert alignments for export."""
